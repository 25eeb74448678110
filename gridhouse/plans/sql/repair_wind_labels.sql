WITH verdicts AS (
    SELECT country_code,
           sum(abs(coalesce(wind_offshore, 0) - wind_onshore_actual_aggregated))
               < sum(abs(coalesce(wind_onshore, 0) - wind_onshore_actual_aggregated)) AS exchanged
    FROM current_wind_solar JOIN current_generation USING (country_code, ts) GROUP BY ALL
)
SELECT ts, country_code, solar,
       if(exchanged, f.wind_onshore, f.wind_offshore) AS wind_offshore,
       if(exchanged, f.wind_offshore, f.wind_onshore) AS wind_onshore,
       year, month, day, coalesce(exchanged, false) AS repaired
FROM raw_wind_solar_forecast AS f LEFT JOIN verdicts USING (country_code)
