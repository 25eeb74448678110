SELECT a.*, if(a.ts < f.ts + INTERVAL 1 HOUR, f.ts, NULL) AS forecast_ts,
       if(forecast_ts IS NULL, NULL, f.forecasted_load) AS forecasted_load,
       if(forecast_ts IS NULL, NULL, actual_load - f.forecasted_load) AS deviation
FROM load_readings AS a
ASOF LEFT JOIN forecast_readings AS f ON a.country_code = f.country_code AND a.ts >= f.ts
