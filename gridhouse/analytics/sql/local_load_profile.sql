WITH localised AS (
    SELECT country_code, actual_load, coalesce(c.time_zone, 'UTC') AS zone,
           timezone(zone, timezone('UTC', ts)) AS local_ts
    FROM load_readings LEFT JOIN countries AS c ON country = country_code[:2]
)
SELECT country_code, if(isodow(local_ts) >= 6, 'weekend', 'weekday') AS day_type,
       hour(local_ts)::INT AS local_hour, zone AS time_zone, count(*) AS readings,
       avg(actual_load) AS mean_load, max(actual_load) AS max_load
FROM localised GROUP BY ALL
