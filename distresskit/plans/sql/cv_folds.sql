WITH reports AS (
    SELECT DISTINCT horizon, id, class FROM ratio_reports
)
SELECT horizon, id,
       CAST(CAST(('0x' || substr(md5('fold:' || horizon || '/' || id), 1, 8)) AS BIGINT) % 4 AS INTEGER) AS fold
FROM reports
WHERE class IN (0, 1)
  AND CAST(('0x' || substr(md5('42:' || horizon || '/' || id), 1, 8)) AS BIGINT) % 100 < 75
