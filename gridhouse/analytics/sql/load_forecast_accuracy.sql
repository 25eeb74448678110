SELECT country_code, date_trunc('month', ts)::DATE AS month_start, count(*) AS pairs,
       avg(forecasted_load - actual_load) AS bias, avg(abs(forecasted_load - actual_load)) AS mae,
       sqrt(avg((forecasted_load - actual_load) ** 2)) AS rmse,
       avg(abs(forecasted_load - actual_load) / nullif(abs(actual_load), 0)) AS mape
FROM load_readings JOIN forecast_readings USING (country_code, ts)
GROUP BY ALL
