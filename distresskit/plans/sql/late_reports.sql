WITH reports AS (
    SELECT DISTINCT * FROM ratio_reports
),
d AS (
    SELECT horizon, id, fiscal_year,
           CAST(floor((epoch_us(received_at) - epoch_us(make_timestamp(fiscal_year, 12, 31, 0, 0, 0)))
                      / 86400000000.0) AS INTEGER) AS days_late
    FROM reports
)
SELECT horizon, id, fiscal_year, days_late FROM d WHERE days_late >= 365
