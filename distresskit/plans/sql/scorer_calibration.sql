WITH reports AS (
    SELECT DISTINCT horizon, id, CAST(class AS INTEGER) AS label FROM ratio_reports
),
named AS (
    SELECT *, lower(trim(scorer)) AS nscorer FROM risk_scores
),
latest AS (
    SELECT horizon, id, nscorer AS scorer, score
    FROM (SELECT *, row_number() OVER (PARTITION BY horizon, id, nscorer
                                       ORDER BY scored_at DESC, score_id DESC) AS rn FROM named)
    WHERE rn = 1
),
pairs AS (
    SELECT l.scorer, l.score, r.label
    FROM latest l JOIN reports r ON r.horizon = l.horizon AND r.id = l.id
    WHERE l.score IS NOT NULL AND r.label IN (0, 1)
),
binned AS (
    SELECT scorer, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, score, label FROM pairs
)
SELECT scorer, bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, count(*)::BIGINT AS n,
       avg(score) AS mean_score, avg(label::DOUBLE) AS bankrupt_rate
FROM binned
GROUP BY scorer, bin
