WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
labelled AS (
    SELECT *, CAST(class AS INTEGER) AS label,
           CAST(('0x' || substr(md5('42:' || horizon || '/' || id), 1, 8)) AS BIGINT) % 100 < 75 AS is_train
    FROM reports WHERE class IN (0, 1)
),
cells AS (
    SELECT *, trim(raw, ' ' || chr(9)) AS t, CAST(substr(attr, 5) AS INTEGER) AS k
    FROM (SELECT * FROM labelled UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
),
clean AS (
    SELECT horizon, id, label, is_train, attr, k,
           CASE WHEN t <> '0'
                 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM cells
),
means AS (
    SELECT attr, count(value) AS n, avg(value) AS mean FROM clean WHERE is_train GROUP BY attr
),
filled AS (
    SELECT c.*, coalesce(c.value, m.mean) AS fv FROM clean c JOIN means m ON m.attr = c.attr
),
devs AS (
    SELECT attr, stddev_samp(fv) AS sd FROM filled WHERE is_train GROUP BY attr
),
scaled AS (
    SELECT f.horizon, f.id, f.label, f.is_train, f.attr, f.k,
           CASE WHEN d.sd = 0 THEN 0.0 ELSE f.fv / d.sd END AS x
    FROM filled f JOIN devs d ON d.attr = f.attr
)
SELECT horizon, id, list(value ORDER BY k) AS features, label, is_train
FROM clean GROUP BY horizon, id, label, is_train
HAVING count(value) = count(*)
