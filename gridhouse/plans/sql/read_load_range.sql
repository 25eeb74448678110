SELECT ts, actual_load, strftime(ts, '%b') AS short_month, 'Q' || quarter(ts) AS quarter,
       week(ts) AS iso_week_number
FROM staged_load
WHERE ts >= '2024-03-25 06:00' AND ts < '2024-04-01 06:00'
