WITH marked AS (
    SELECT *, actual_load = lag(actual_load) OVER area
              AND ts <= lag(ts) OVER area + INTERVAL 1 HOUR AS continues
    FROM load_readings WINDOW area AS (PARTITION BY country_code ORDER BY ts)
),
started AS (
    SELECT *, max(if(continues, NULL, ts)) OVER (PARTITION BY country_code ORDER BY ts) AS run_start
    FROM marked
)
SELECT country_code, run_start, max(ts) AS run_end, actual_load, count(*) AS readings
FROM started
GROUP BY country_code, run_start, actual_load
HAVING run_end >= run_start + INTERVAL 3 HOUR
