WITH versions AS (
    SELECT DISTINCT NULL::BIGINT AS resubmission_id, NULL::BIGINT AS revision, * FROM ratio_reports
    UNION ALL BY NAME
    SELECT * FROM ratio_resubmissions
),
latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY horizon, id
        ORDER BY received_at DESC, resubmission_id IS NULL, revision DESC NULLS LAST, resubmission_id DESC NULLS LAST
    ) = 1
),
cells AS (
    SELECT *, trim(raw, ' ' || chr(9)) AS t, CAST(substr(attr, 5) AS INTEGER) AS k
    FROM (SELECT * FROM latest UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
),
clean AS (
    SELECT *,
           CASE WHEN t <> '0'
                 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM cells
)
SELECT horizon, id, any_value(resubmission_id) AS resubmission_id, any_value(company_id) AS company_id,
       any_value(fiscal_year) AS fiscal_year, any_value(received_at) AS received_at,
       CAST(any_value(class) AS INTEGER) AS label, list(value ORDER BY k) AS ratios
FROM clean GROUP BY horizon, id
