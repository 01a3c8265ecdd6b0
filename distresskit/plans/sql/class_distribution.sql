WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
c AS (SELECT CAST(class AS INTEGER) AS label, count(*)::BIGINT AS n FROM reports WHERE class IS NOT NULL GROUP BY 1)
SELECT label, n, n::DOUBLE / sum(n) OVER () AS share,
       (row_number() OVER (ORDER BY n DESC, label))::INTEGER AS rank
FROM c
