WITH reports AS (
    SELECT DISTINCT horizon, id, class FROM ratio_reports
)
SELECT horizon, id, CAST(class AS INTEGER) AS label,
       CAST(('0x' || substr(md5('42:' || horizon || '/' || id), 1, 8)) AS BIGINT) % 100 < 75 AS is_train
FROM reports WHERE class IN (0, 1)
