WITH time_only AS (
    SELECT ts, count(*) AS fact_rows, sum(forecasted_load) AS load_sum, sum(solar) AS solar_sum,
           sum(wind_offshore) AS wind_offshore_sum, sum(wind_onshore) AS wind_onshore_sum
    FROM staged_load_forecast LEFT JOIN staged_wind_solar USING (ts)
    WHERE ts IS NOT NULL GROUP BY ts
)
SELECT ts,
       (SELECT count(*) FROM staged_load_forecast WHERE ts = t.ts) AS load_rows,
       (SELECT count(*) FROM staged_wind_solar WHERE ts = t.ts) AS wind_solar_rows,
       fact_rows,
       (SELECT count(*) FROM forecast_fact WHERE ts = t.ts) AS by_country_rows,
       load_sum, solar_sum, wind_offshore_sum, wind_onshore_sum
FROM time_only AS t
