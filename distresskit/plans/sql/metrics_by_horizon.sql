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
    SELECT scorer, horizon, label, prediction, rank() OVER (PARTITION BY scorer, horizon ORDER BY score) AS r,
           count(*) OVER (PARTITION BY scorer, horizon, score) AS ties
    FROM pairs
),
g AS (
    SELECT scorer, horizon, count(*) AS n,
           count(*) FILTER (WHERE label = 1) AS np,
           count(*) FILTER (WHERE label = 0) AS nn,
           sum(r + (ties - 1) / 2.0) FILTER (WHERE label = 1) AS rs,
           count(*) FILTER (WHERE label = prediction) AS correct,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM ranked GROUP BY scorer, horizon
)
SELECT scorer, horizon, n::BIGINT AS n, np::BIGINT AS n_pos,
       CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nn) END AS auc,
       correct::DOUBLE / n AS accuracy,
       CASE WHEN np > 0 THEN tp::DOUBLE / np END AS recall
FROM g
