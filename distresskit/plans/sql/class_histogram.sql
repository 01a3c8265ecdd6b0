WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
cells AS (
    SELECT *, trim(raw, ' ' || chr(9)) AS t
    FROM (SELECT * FROM reports UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
),
clean AS (
    SELECT *,
           CASE WHEN t <> '0'
                 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS value,
           CAST(class AS INTEGER) AS label
    FROM cells
),
v AS (SELECT attr, value AS x FROM clean
      WHERE attr IN ('Attr1', 'Attr2', 'Attr3', 'Attr10') AND label = 1 AND value IS NOT NULL),
s AS (
    SELECT attr, count(*) AS n, min(x) AS mn, max(x) AS mx,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY attr
),
b AS (
    SELECT attr, n,
           CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo,
           CASE WHEN mx = mn THEN 1.0 ELSE mx - mn END AS r,
           CASE WHEN mx = mn THEN 1 ELSE CAST(ceil((mx - mn) / least(
                greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (mx - mn) / (2 * sqrt(n))),
                (mx - mn) / (log2(n) + 1))) AS INTEGER) END AS nb
    FROM s
),
grid AS (SELECT attr, n, lo, r, nb, unnest(range(nb)) AS bin FROM b),
counts AS (
    SELECT v.attr, CAST(least(floor((v.x - b.lo) / b.r * b.nb), b.nb - 1) AS INTEGER) AS bin,
           count(*) AS c
    FROM v JOIN b ON v.attr = b.attr GROUP BY 1, 2
)
SELECT g.attr, g.bin::INTEGER AS bin, g.lo + g.bin * g.r / g.nb AS lower,
       g.lo + (g.bin + 1) * g.r / g.nb AS upper,
       coalesce(c.c, 0)::BIGINT AS n_in_bin,
       coalesce(c.c, 0) / (g.n * ((g.lo + (g.bin + 1) * g.r / g.nb) - (g.lo + g.bin * g.r / g.nb))) AS density
FROM grid g LEFT JOIN counts c ON c.attr = g.attr AND c.bin = g.bin
