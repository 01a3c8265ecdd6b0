WITH reports AS (
    SELECT DISTINCT horizon, id, CAST(class AS INTEGER) AS label FROM ratio_reports
),
named AS (
    SELECT *, lower(trim(scorer)) AS nscorer FROM risk_scores
),
latest AS (
    SELECT horizon, id, nscorer AS scorer, score_id, score, flagged, scored_at
    FROM (SELECT *, row_number() OVER (PARTITION BY horizon, id, nscorer
                                       ORDER BY scored_at DESC, score_id DESC) AS rn FROM named)
    WHERE rn = 1
),
labelled AS (
    SELECT l.*, r.label FROM latest l LEFT JOIN reports r ON r.horizon = l.horizon AND r.id = l.id
),
pairs AS (
    SELECT *, CASE WHEN flagged THEN 1 ELSE 0 END AS prediction
    FROM labelled WHERE score IS NOT NULL AND label IN (0, 1)
)
SELECT scorer, label, prediction, count(*)::BIGINT AS n FROM pairs GROUP BY scorer, label, prediction
