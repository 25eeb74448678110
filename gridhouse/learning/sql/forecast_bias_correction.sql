WITH lines AS (
    SELECT country_code, count(*) AS pairs,
           pairs >= 24 AND count(DISTINCT forecasted_load) > 1 AS has_line,
           regr_slope(actual_load, forecasted_load) AS fitted_slope,
           regr_intercept(actual_load, forecasted_load) AS fitted_intercept
    FROM load_readings JOIN forecast_readings USING (country_code, ts)
    WHERE ts < '2024-03-28' AND actual_load > 0 AND forecasted_load > 0
      AND greatest(actual_load, forecasted_load) <= 2 * least(actual_load, forecasted_load)
    GROUP BY country_code
)
SELECT country_code, ts, forecasted_load, coalesce(pairs, 0) AS training_pairs,
       if(has_line, fitted_slope, 1) AS slope, if(has_line, fitted_intercept, 0) AS intercept,
       intercept + slope * forecasted_load AS corrected_load
FROM forecast_readings LEFT JOIN lines USING (country_code)
WHERE ts >= '2024-03-28'
