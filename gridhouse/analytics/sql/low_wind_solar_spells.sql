WITH pairs AS (
    SELECT country_code, ts, actual_load,
           list_sum([solar_actual_aggregated, wind_offshore_actual_aggregated,
                     wind_onshore_actual_aggregated]) AS output
    FROM current_load JOIN current_generation USING (country_code, ts)
),
low_hours AS (
    SELECT country_code, date_trunc('hour', ts) AS hour_start,
           sum(actual_load) AS demand, sum(output) AS green
    FROM pairs WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING demand > 0 AND demand > 10 * green
),
spells AS (
    SELECT *, hour_start - to_hours(row_number() OVER (
        PARTITION BY country_code ORDER BY hour_start)) AS spell
    FROM low_hours
)
SELECT country_code, min(hour_start) AS spell_start, max(hour_start) + INTERVAL 1 HOUR AS spell_end,
       count(*) AS spell_hours, sum(green) / sum(demand) AS green_share
FROM spells GROUP BY country_code, spell HAVING count(*) >= 12
