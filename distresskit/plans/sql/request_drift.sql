WITH training AS (
    SELECT * FROM (SELECT DISTINCT * FROM ratio_reports)
    WHERE class IN (0, 1) AND CAST(('0x' || substr(md5('42:' || horizon || '/' || id), 1, 8)) AS BIGINT) % 100 < 75
),
raw_cells AS (
    SELECT TRUE AS own, attr, raw FROM (SELECT * FROM training UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
    UNION ALL
    SELECT FALSE, attr, raw FROM (SELECT * FROM scoring_requests UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
),
cells AS (
    SELECT own, attr,
           CASE WHEN t <> '0'
                 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM (SELECT own, attr, trim(raw, ' ' || chr(9)) AS t FROM raw_cells)
),
gaps AS (
    SELECT attr,
           count(*) FILTER (own) OVER upto / count(*) FILTER (own) OVER whole
               - count(*) FILTER (NOT own) OVER upto / count(*) FILTER (NOT own) OVER whole AS gap
    FROM cells WHERE value IS NOT NULL
    WINDOW upto AS (PARTITION BY attr ORDER BY value RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY attr)
)
SELECT attr,
       avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (own) AS missing_training,
       avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (NOT own) AS missing_requests,
       (SELECT max(abs(gap)) FROM gaps WHERE gaps.attr = cells.attr) AS distance
FROM cells GROUP BY attr
