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
pts AS (SELECT attr, label, value FROM clean WHERE label IN (0, 1) AND value IS NOT NULL),
ranked AS (
    SELECT attr, label, rank() OVER (PARTITION BY attr ORDER BY value) AS r,
           count(*) OVER (PARTITION BY attr, value) AS ties
    FROM pts
),
stats AS (
    SELECT attr,
           count(*) FILTER (WHERE label = 1) AS n_pos,
           count(*) FILTER (WHERE label = 0) AS n_neg,
           sum(r + (ties - 1) / 2.0) FILTER (WHERE label = 1) AS rank_sum
    FROM ranked GROUP BY attr
),
every AS (SELECT DISTINCT attr FROM clean),
scored AS (
    SELECT e.attr, coalesce(s.n_pos + s.n_neg, 0)::BIGINT AS n,
           CASE WHEN s.n_pos > 0 AND s.n_neg > 0
                THEN (s.rank_sum - s.n_pos * (s.n_pos + 1) / 2.0) / (s.n_pos * s.n_neg) END AS auc
    FROM every e LEFT JOIN stats s ON s.attr = e.attr
)
SELECT attr, n, auc, greatest(auc, 1 - auc) AS strength,
       (row_number() OVER (ORDER BY greatest(auc, 1 - auc) DESC NULLS LAST,
                                    CAST(substr(attr, 5) AS INTEGER)))::INTEGER AS rank
FROM scored
