WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
cells AS (
    SELECT *, trim(raw, ' ' || chr(9)) AS t
    FROM (SELECT * FROM reports UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
),
clean AS (
    SELECT *,
           CASE WHEN t <> '0'
                 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS value,
           CAST(class AS INTEGER) AS label
    FROM cells
),
q AS (
    SELECT attr, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM clean WHERE value IS NOT NULL GROUP BY attr
)
SELECT q.attr, q.q1, q.q3,
       count(*) FILTER (WHERE c.value < q.q1 - 1.5 * (q.q3 - q.q1))::BIGINT AS n_low,
       count(*) FILTER (WHERE c.value > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_high
FROM q JOIN clean c ON c.attr = q.attr AND c.value IS NOT NULL
GROUP BY q.attr, q.q1, q.q3
