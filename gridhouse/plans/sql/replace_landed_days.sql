SELECT ts, country_code,
       readings[list_position(headers, 'Actual Load')] AS actual_load,
       year(logical_date)::INT AS year, month(logical_date)::INT AS month,
       day(logical_date)::INT AS day
FROM winning_points
WHERE feed = 'actual_load'
UNION ALL
SELECT * FROM raw_actual_load AS old
WHERE NOT EXISTS (
    FROM winning_points
    WHERE feed = 'actual_load' AND country_key = lower(old.country_code)
      AND logical_date = make_date(old.year, old.month, old.day)
)
