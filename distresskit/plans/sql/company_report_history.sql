WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports WHERE company_id IS NOT NULL
),
years AS (
    SELECT company_id, fiscal_year, count(*) AS n_reports,
           min(horizon) FILTER (WHERE class = 1) AS years_to_bankruptcy,
           avg(CASE WHEN trim(Attr1, ' ' || chr(9)) <> '0' AND regexp_full_match(trim(Attr1, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(Attr1, ' ' || chr(9)) AS DOUBLE))
             THEN TRY_CAST(trim(Attr1, ' ' || chr(9)) AS DOUBLE) END) AS Attr1,
           avg(CASE WHEN trim(Attr2, ' ' || chr(9)) <> '0' AND regexp_full_match(trim(Attr2, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(Attr2, ' ' || chr(9)) AS DOUBLE))
             THEN TRY_CAST(trim(Attr2, ' ' || chr(9)) AS DOUBLE) END) AS Attr2,
           avg(CASE WHEN trim(Attr3, ' ' || chr(9)) <> '0' AND regexp_full_match(trim(Attr3, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(Attr3, ' ' || chr(9)) AS DOUBLE))
             THEN TRY_CAST(trim(Attr3, ' ' || chr(9)) AS DOUBLE) END) AS Attr3,
           avg(CASE WHEN trim(Attr10, ' ' || chr(9)) <> '0' AND regexp_full_match(trim(Attr10, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(Attr10, ' ' || chr(9)) AS DOUBLE))
             THEN TRY_CAST(trim(Attr10, ' ' || chr(9)) AS DOUBLE) END) AS Attr10
    FROM reports GROUP BY company_id, fiscal_year
)
SELECT y.company_id, y.fiscal_year, y.n_reports::BIGINT AS n_reports, y.years_to_bankruptcy::INTEGER AS years_to_bankruptcy,
       y.Attr1, y.Attr1 - p.Attr1 AS Attr1_change,
       y.Attr2, y.Attr2 - p.Attr2 AS Attr2_change,
       y.Attr3, y.Attr3 - p.Attr3 AS Attr3_change,
       y.Attr10, y.Attr10 - p.Attr10 AS Attr10_change
FROM years y LEFT JOIN years p ON p.company_id = y.company_id AND p.fiscal_year = y.fiscal_year - 1
