WITH areas AS (
    SELECT grid_region, date_trunc('month', hour_start)::DATE AS month_start, country_code,
           hour_start AS peak_hour,
           sum(hourly_load) OVER (PARTITION BY grid_region, hour_start) AS region_load,
           hourly_load AS area_load
    FROM load_hours JOIN countries ON country = country_code[:2]
)
SELECT *, area_load / nullif(region_load, 0) AS share
FROM areas
QUALIFY 1 = rank() OVER (PARTITION BY grid_region, month_start ORDER BY region_load DESC, peak_hour)
