FROM forecast_fact WHERE country_code IS NOT NULL AND ts IS NOT NULL
