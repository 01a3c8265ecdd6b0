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
cut AS (SELECT unnest([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cutoff),
agg AS (
    SELECT p.scorer, c.cutoff,
           count(*) FILTER (WHERE p.score >= c.cutoff) AS npred,
           count(*) FILTER (WHERE p.score >= c.cutoff AND p.label = 1) AS tp,
           count(*) FILTER (WHERE p.label = 1) AS pos
    FROM pairs p, cut c GROUP BY p.scorer, c.cutoff
)
SELECT scorer, cutoff::DOUBLE AS cutoff, npred::BIGINT AS n_predicted,
       CASE WHEN npred > 0 THEN tp::DOUBLE / npred END AS precision,
       CASE WHEN pos > 0 THEN tp::DOUBLE / pos END AS recall,
       CASE WHEN npred + pos > 0 THEN 2.0 * tp / (npred + pos) END AS f1_positive
FROM agg
