WITH consumption AS (
    SELECT DISTINCT country_key, ts, readings[list_position(headers, 'Forecasted Load')] AS demand
    FROM winning_points WHERE feed = 'load_forecast'
),
weather AS (
    SELECT DISTINCT country_key, ts,
           readings[list_position(headers, 'Solar')] AS solar,
           readings[list_position(headers, 'Wind Offshore')] AS offshore,
           readings[list_position(headers, 'Wind Onshore')] AS onshore
    FROM winning_points WHERE feed = 'wind_solar_forecast'
)
SELECT country_key, ts, unnest(['consumption', 'solar', 'wind_offshore', 'wind_onshore']) AS type,
       unnest([demand, solar, offshore, onshore]) AS load
FROM consumption LEFT JOIN weather USING (country_key, ts)
