SELECT country_code, ts, solar, wind_offshore, wind_onshore, import_date::TIMESTAMP AS import_date
FROM landed_wind_solar
