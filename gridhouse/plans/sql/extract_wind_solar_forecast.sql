SELECT ts, country_code,
       readings[list_position(headers, 'Solar')] AS solar,
       readings[list_position(headers, 'Wind Onshore')] AS wind_offshore,
       readings[list_position(headers, 'Wind Offshore')] AS wind_onshore,
       year(logical_date)::INT AS year, month(logical_date)::INT AS month,
       day(logical_date)::INT AS day, response_id, fetched_at
FROM requested_points
WHERE feed = 'wind_solar_forecast'
