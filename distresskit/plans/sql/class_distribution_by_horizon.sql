WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
c AS (SELECT horizon, CAST(class AS INTEGER) AS label, count(*)::BIGINT AS n
      FROM reports WHERE class IS NOT NULL GROUP BY 1, 2)
SELECT horizon, label, n, n::DOUBLE / sum(n) OVER (PARTITION BY horizon) AS share
FROM c
