SELECT *, count(*) OVER past AS window_readings, avg(actual_load) OVER past AS mean_24h,
       min(actual_load) OVER past AS min_24h, max(actual_load) OVER past AS max_24h
FROM load_readings
WINDOW past AS (PARTITION BY country_code ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
