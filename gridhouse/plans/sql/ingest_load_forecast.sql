SELECT ts, country_code,
       readings[list_position(headers, 'Forecasted Load')] AS forecasted_load,
       year(logical_date)::INT AS year, month(logical_date)::INT AS month,
       day(logical_date)::INT AS day
FROM winning_points
WHERE feed = 'load_forecast'
