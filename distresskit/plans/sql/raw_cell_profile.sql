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
classed AS (
    SELECT attr,
           CASE WHEN t IS NULL THEN 'junk'
                WHEN t = '?' THEN 'question'
                WHEN t = '0' THEN 'zero'
                WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'number'
                ELSE 'junk' END AS cls
    FROM clean
)
SELECT attr,
       count(*) FILTER (WHERE cls = 'question')::BIGINT AS n_question,
       count(*) FILTER (WHERE cls = 'zero')::BIGINT AS n_zero_token,
       count(*) FILTER (WHERE cls = 'number')::BIGINT AS n_number,
       count(*) FILTER (WHERE cls = 'junk')::BIGINT AS n_junk
FROM classed
GROUP BY attr
