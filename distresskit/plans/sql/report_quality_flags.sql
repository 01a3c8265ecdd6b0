WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
cells AS (
    SELECT *, trim(raw, ' ' || chr(9)) AS t
    FROM (SELECT * FROM reports UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
),
per AS (
    SELECT horizon, id,
           count(*) FILTER (WHERE (CASE WHEN t <> '0' AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END) IS NULL)::INTEGER AS n_missing,
           count(*) FILTER (WHERE t IS NULL OR NOT (t = '?' OR t = '0' OR regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')))::INTEGER AS n_junk,
           bool_or(class IS NULL) AS null_label,
           bool_or(company_id IS NULL) AS null_company
    FROM cells GROUP BY horizon, id
)
SELECT horizon, id, n_missing, n_junk, null_label, null_company, (null_label OR n_junk > 0) AS quarantined
FROM per
