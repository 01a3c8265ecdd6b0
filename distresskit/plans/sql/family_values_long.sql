WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
chosen AS (
    SELECT attr FROM ratio_definitions
    WHERE lower(trim(family)) = 'leverage' AND attr NOT IN ('Attr37')
)
SELECT horizon, id, attr, (CASE WHEN t <> '0' AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END) AS value
FROM (SELECT *, trim(raw, ' ' || chr(9)) AS t
      FROM (SELECT * FROM reports UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$')))))
WHERE attr IN (SELECT attr FROM chosen)
