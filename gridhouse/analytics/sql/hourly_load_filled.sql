WITH grid AS (
    SELECT country_code,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS slot
    FROM load_hours GROUP BY country_code
)
SELECT g.country_code, slot AS hour_start, if(a.hour_start = slot, a.readings, 0) AS readings,
       CASE WHEN a.hour_start = slot THEN a.hourly_load
            WHEN b.hour_start <= a.hour_start + INTERVAL 7 HOUR
            THEN a.hourly_load + (b.hourly_load - a.hourly_load)
                 * epoch(slot - a.hour_start) / epoch(b.hour_start - a.hour_start)
       END AS hourly_load,
       CASE WHEN a.hour_start = slot THEN 'observed'
            WHEN b.hour_start <= a.hour_start + INTERVAL 7 HOUR THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM grid AS g
ASOF JOIN load_hours AS a ON g.country_code = a.country_code AND slot >= a.hour_start
ASOF JOIN load_hours AS b ON g.country_code = b.country_code AND slot <= b.hour_start
