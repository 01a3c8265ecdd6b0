WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
firsts AS (
    SELECT horizon, id,
           min(id) OVER (PARTITION BY horizon, company_id, fiscal_year, class,
                         Attr1, Attr2, Attr3, Attr4, Attr5, Attr6, Attr7, Attr8, Attr9, Attr10, Attr11, Attr12, Attr13, Attr14, Attr15, Attr16, Attr17, Attr18, Attr19, Attr20, Attr21, Attr22, Attr23, Attr24, Attr25, Attr26, Attr27, Attr28, Attr29, Attr30, Attr31, Attr32, Attr33, Attr34, Attr35, Attr36, Attr37, Attr38, Attr39, Attr40, Attr41, Attr42, Attr43, Attr44, Attr45, Attr46, Attr47, Attr48, Attr49, Attr50, Attr51, Attr52, Attr53, Attr54, Attr55, Attr56, Attr57, Attr58, Attr59, Attr60, Attr61, Attr62, Attr63, Attr64) AS first_id
    FROM reports
)
SELECT horizon, id, first_id AS original_id FROM firsts WHERE id > first_id
