SELECT country_code, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       min(actual_load) AS min_load, avg(actual_load) AS mean_load, max(actual_load) AS max_load
FROM load_readings GROUP BY ALL
