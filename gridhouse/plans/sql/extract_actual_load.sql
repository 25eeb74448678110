SELECT ts, country_code,
       readings[list_position(headers, 'Actual Load')] AS actual_load,
       year(logical_date)::INT AS year, month(logical_date)::INT AS month,
       day(logical_date)::INT AS day, response_id, fetched_at
FROM requested_points
WHERE feed = 'actual_load'
