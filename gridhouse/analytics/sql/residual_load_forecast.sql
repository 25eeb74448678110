WITH residuals AS (
    SELECT country_code, ts, forecasted_load - coalesce(solar, 0) - coalesce(wind_offshore, 0)
                             - coalesce(wind_onshore, 0) AS residual
    FROM current_load_forecast LEFT JOIN current_wind_solar USING (country_code, ts)
    WHERE forecasted_load IS NOT NULL
)
SELECT country_code, ts::DATE AS utc_day, count(*) AS instants,
       count(*) FILTER (residual < 0) AS surplus_instants, min(residual) AS min_residual,
       avg(residual) AS mean_residual, max(residual) AS max_residual,
       first(ts ORDER BY residual DESC, ts) AS peak_ts
FROM residuals GROUP BY ALL
