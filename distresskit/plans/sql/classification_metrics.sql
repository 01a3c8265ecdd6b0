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
),
counts AS (
    SELECT scorer,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM pairs GROUP BY scorer
),
metrics AS (
    SELECT scorer, (tp + fp + tn + fn)::BIGINT AS n,
           (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy,
           CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
           CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1_positive,
           (tp + fn)::DOUBLE / (tp + fp + tn + fn) * coalesce(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END, 0)
             + (tn + fp)::DOUBLE / (tp + fp + tn + fn) * coalesce(CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) END, 0) AS f1_weighted,
           sqrt((fp + fn)::DOUBLE / (tp + fp + tn + fn)) AS rmse
    FROM counts
)
SELECT * FROM metrics
