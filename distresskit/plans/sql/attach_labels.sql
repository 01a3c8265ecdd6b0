WITH reports AS (
    SELECT DISTINCT horizon, id, CAST(class AS INTEGER) AS label FROM ratio_reports
)
SELECT s.score_id, s.horizon, s.id, r.label
FROM risk_scores s JOIN reports r ON r.horizon = s.horizon AND r.id = s.id
WHERE r.label IN (0, 1)
