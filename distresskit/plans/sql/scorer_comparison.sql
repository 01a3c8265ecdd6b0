WITH reports AS (
    SELECT DISTINCT horizon, id, CAST(class AS INTEGER) AS label FROM ratio_reports
),
latest AS (
    SELECT horizon, id, lower(trim(scorer)) AS scorer, score FROM risk_scores
    QUALIFY row_number() OVER (PARTITION BY horizon, id, lower(trim(scorer)) ORDER BY scored_at DESC, score_id DESC) = 1
),
pairs AS (
    SELECT l.*, r.label FROM latest l JOIN reports r USING (horizon, id) WHERE score IS NOT NULL AND label IN (0, 1)
),
common AS (
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.label, a.score AS sa, b.score AS sb
    FROM pairs a JOIN pairs b USING (horizon, id) WHERE a.scorer < b.scorer
),
-- Among all rows less those among the row's own label: its place among the other label.
placed AS (
    SELECT scorer_a, scorer_b, label,
           rank() OVER (PARTITION BY scorer_a, scorer_b ORDER BY sa)
             + (count(*) OVER (PARTITION BY scorer_a, scorer_b, sa) - 1) / 2.0
             - rank() OVER (PARTITION BY scorer_a, scorer_b, label ORDER BY sa)
             - (count(*) OVER (PARTITION BY scorer_a, scorer_b, label, sa) - 1) / 2.0 AS below_a,
           rank() OVER (PARTITION BY scorer_a, scorer_b ORDER BY sb)
             + (count(*) OVER (PARTITION BY scorer_a, scorer_b, sb) - 1) / 2.0
             - rank() OVER (PARTITION BY scorer_a, scorer_b, label ORDER BY sb)
             - (count(*) OVER (PARTITION BY scorer_a, scorer_b, label, sb) - 1) / 2.0 AS below_b,
           count(*) FILTER (WHERE label = 1) OVER (PARTITION BY scorer_a, scorer_b) AS np,
           count(*) FILTER (WHERE label = 0) OVER (PARTITION BY scorer_a, scorer_b) AS nn
    FROM common
)
SELECT scorer_a, scorer_b, any_value(np)::BIGINT AS n_pos, any_value(nn)::BIGINT AS n_neg,
       avg(below_a / nullif(nn, 0)) FILTER (WHERE label = 1) AS auc_a,
       avg(below_b / nullif(nn, 0)) FILTER (WHERE label = 1) AS auc_b,
       sqrt(var_samp((below_a - below_b) / nullif(nn, 0)) FILTER (WHERE label = 1) / nullif(any_value(np), 0)
            + var_samp((below_b - below_a) / nullif(np, 0)) FILTER (WHERE label = 0) / nullif(any_value(nn), 0)) AS std_error
FROM placed GROUP BY scorer_a, scorer_b
