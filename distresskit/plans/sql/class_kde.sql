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
           stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM v GROUP BY attr HAVING count(*) >= 2
),
g AS (
    SELECT attr, n, h, unnest(range(200)) AS point,
           mn - 3 * h AS g0, (mx - mn + 6 * h) / 199 AS dx
    FROM s WHERE h > 0
)
SELECT g.attr, g.point::INTEGER AS point, g.g0 + g.point * g.dx AS x,
       sum(exp(-0.5 * pow(((g.g0 + g.point * g.dx) - v.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.attr = g.attr
GROUP BY g.attr, g.point, g.g0, g.dx, g.n, g.h
