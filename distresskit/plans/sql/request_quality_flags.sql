WITH cells AS (
    SELECT request_id, trim(raw, ' ' || chr(9)) AS t
    FROM (SELECT * FROM scoring_requests UNPIVOT INCLUDE NULLS (raw FOR attr IN (COLUMNS('^Attr[0-9]+$'))))
),
per AS (
    SELECT request_id,
           count(*) FILTER (WHERE (CASE WHEN t <> '0' AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END) IS NULL)::INTEGER AS n_missing,
           count(*) FILTER (WHERE t IS NULL OR NOT (t = '?' OR t = '0' OR regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')))::INTEGER AS n_junk
    FROM cells GROUP BY request_id
),
firsts AS (
    SELECT request_id,
           min(request_id) OVER (PARTITION BY company_id, horizon, fiscal_year,
                                             Attr1, Attr2, Attr3, Attr4, Attr5, Attr6, Attr7, Attr8, Attr9, Attr10, Attr11, Attr12, Attr13, Attr14, Attr15, Attr16, Attr17, Attr18, Attr19, Attr20, Attr21, Attr22, Attr23, Attr24, Attr25, Attr26, Attr27, Attr28, Attr29, Attr30, Attr31, Attr32, Attr33, Attr34, Attr35, Attr36, Attr37, Attr38, Attr39, Attr40, Attr41, Attr42, Attr43, Attr44, Attr45, Attr46, Attr47, Attr48, Attr49, Attr50, Attr51, Attr52, Attr53, Attr54, Attr55, Attr56, Attr57, Attr58, Attr59, Attr60, Attr61, Attr62, Attr63, Attr64) AS first_id
    FROM scoring_requests
)
SELECT p.request_id, p.n_missing, p.n_junk,
       CASE WHEN f.first_id < p.request_id THEN f.first_id END AS repeat_of
FROM per p JOIN firsts f ON f.request_id = p.request_id
