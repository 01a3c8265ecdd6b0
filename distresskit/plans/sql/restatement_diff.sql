WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
old AS (
    SELECT horizon, id, class AS label, attr, (CASE WHEN t <> '0' AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END) AS v
    FROM (SELECT *, trim(raw, ' ' || chr(9)) AS t
          FROM (SELECT * FROM reports UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$')))))
),
new AS (
    SELECT resubmission_id, horizon, id, class AS label, attr, (CASE WHEN t <> '0' AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END) AS v
    FROM (SELECT *, trim(raw, ' ' || chr(9)) AS t
          FROM (SELECT * FROM ratio_resubmissions UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$')))))
)
SELECT n.resubmission_id, n.horizon, n.id,
       count(*) FILTER (WHERE o.v IS NOT NULL AND n.v IS NOT NULL AND o.v <> n.v)::INTEGER AS n_changed,
       count(*) FILTER (WHERE o.v IS NULL AND n.v IS NOT NULL)::INTEGER AS n_filled,
       count(*) FILTER (WHERE o.v IS NOT NULL AND n.v IS NULL)::INTEGER AS n_blanked,
       coalesce(bool_or(o.label <> n.label), false) AS label_changed
FROM new n JOIN old o ON o.horizon = n.horizon AND o.id = n.id AND o.attr = n.attr
GROUP BY n.resubmission_id, n.horizon, n.id
