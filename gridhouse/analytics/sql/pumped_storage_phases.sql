WITH nets AS (
    SELECT country_code, ts,
           hydro_pumped_storage_actual_aggregated - hydro_pumped_storage_actual_consumption AS net
    FROM current_generation WHERE net IS NOT NULL
),
marked AS (
    SELECT *, sign(net) = lag(sign(net)) OVER area
              AND ts <= lag(ts) OVER area + INTERVAL 1 HOUR AS continues
    FROM nets WINDOW area AS (PARTITION BY country_code ORDER BY ts)
),
started AS (
    SELECT *, max(if(continues, NULL, ts)) OVER (PARTITION BY country_code ORDER BY ts) AS first_ts
    FROM marked
)
SELECT country_code, first_ts, max(ts) AS last_ts, if(net > 0, 'generating', 'pumping') AS phase,
       count(*) AS readings, avg(abs(net)) AS mean_power, max(abs(net)) AS peak_power
FROM started WHERE net <> 0 GROUP BY ALL
