SELECT country_code, ts, actual_load, forecasted_load,
       if(actual_load > forecasted_load, 'above', 'below') AS direction
FROM staged_load JOIN staged_load_forecast USING (country_code, ts)
WHERE 10 * abs(actual_load - forecasted_load) > abs(forecasted_load)
