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
pairs AS (
    SELECT a.attr AS attr_a, b.attr AS attr_b
    FROM (SELECT DISTINCT attr, CAST(substr(attr, 5) AS INTEGER) AS k FROM clean) a
    JOIN (SELECT DISTINCT attr, CAST(substr(attr, 5) AS INTEGER) AS k FROM clean) b ON a.k < b.k
),
joined AS (
    SELECT x.attr AS attr_a, y.attr AS attr_b, x.value AS va, y.value AS vb
    FROM clean x JOIN clean y
      ON x.horizon = y.horizon AND x.id = y.id
     AND CAST(substr(x.attr, 5) AS INTEGER) < CAST(substr(y.attr, 5) AS INTEGER)
    WHERE x.value IS NOT NULL AND y.value IS NOT NULL
)
SELECT p.attr_a, p.attr_b, count(j.va)::BIGINT AS n,
       CASE WHEN count(j.va) >= 2 AND var_samp(j.va) > 0 AND var_samp(j.vb) > 0
            THEN corr(j.va, j.vb) END AS correlation
FROM pairs p LEFT JOIN joined j ON j.attr_a = p.attr_a AND j.attr_b = p.attr_b
GROUP BY p.attr_a, p.attr_b
