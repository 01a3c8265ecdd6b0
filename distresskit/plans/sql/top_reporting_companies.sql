WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
c AS (SELECT company_id, count(*)::BIGINT AS n_reports FROM reports WHERE company_id IS NOT NULL GROUP BY 1)
SELECT company_id, (row_number() OVER (ORDER BY n_reports DESC, company_id))::INTEGER AS rank,
       n_reports, n_reports::DOUBLE / (SELECT count(*) FROM reports) AS share
FROM c
ORDER BY n_reports DESC, company_id
LIMIT 10
