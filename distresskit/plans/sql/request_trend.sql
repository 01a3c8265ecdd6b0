WITH asked AS (
    SELECT request_id, company_id, fiscal_year, received_at FROM scoring_requests
),
known AS (
    SELECT DISTINCT horizon, id, company_id, fiscal_year, received_at FROM ratio_reports
),
last AS (
    SELECT a.request_id, k.horizon, k.id, a.fiscal_year - k.fiscal_year AS years_since
    FROM asked a JOIN known k
      ON k.company_id = a.company_id AND k.fiscal_year < a.fiscal_year AND k.received_at < a.received_at
    QUALIFY row_number() OVER (
        PARTITION BY a.request_id ORDER BY k.fiscal_year DESC, k.received_at DESC, k.horizon, k.id
    ) = 1
),
cells AS (
    SELECT request_id, attr, trim(raw, ' ' || chr(9)) AS t, 'new' AS side
    FROM (SELECT * FROM scoring_requests UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
    UNION ALL
    SELECT l.request_id, attr, trim(raw, ' ' || chr(9)), 'old'
    FROM (SELECT * FROM (SELECT DISTINCT * FROM ratio_reports) UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$')))) r
    JOIN last l ON l.horizon = r.horizon AND l.id = r.id
),
clean AS (
    SELECT request_id, attr, side,
           CASE WHEN t <> '0'
                 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM cells
),
moved AS (
    SELECT request_id, attr, max(value) FILTER (WHERE side = 'new') - max(value) FILTER (WHERE side = 'old') AS change
    FROM clean GROUP BY request_id, attr
),
changes AS (
    SELECT request_id, list(change ORDER BY CAST(substr(attr, 5) AS INTEGER)) AS changes FROM moved GROUP BY request_id
)
SELECT request_id, l.horizon AS last_horizon, l.id AS last_id, l.years_since,
       CASE WHEN l.id IS NOT NULL THEN c.changes END AS changes
FROM changes c LEFT JOIN last l USING (request_id)
