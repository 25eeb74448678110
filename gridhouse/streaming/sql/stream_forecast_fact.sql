SELECT country_code, ts, forecasted_load AS load, solar, wind_offshore, wind_onshore,
       w.import_date IS NOT NULL AS has_wind_solar
FROM current_load_forecast LEFT JOIN current_wind_solar AS w USING (country_code, ts)
