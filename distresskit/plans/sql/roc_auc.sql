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
ranked AS (
    SELECT scorer, label, rank() OVER (PARTITION BY scorer ORDER BY score) AS r,
           count(*) OVER (PARTITION BY scorer, score) AS ties
    FROM pairs
),
aucs AS (
    SELECT scorer,
           count(*) FILTER (WHERE label = 1)::BIGINT AS n_pos,
           count(*) FILTER (WHERE label = 0)::BIGINT AS n_neg,
           CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
             (sum(r + (ties - 1) / 2.0) FILTER (WHERE label = 1)
              - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
             / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS auc
    FROM ranked GROUP BY scorer
)
SELECT scorer, n_pos, n_neg, auc FROM aucs
