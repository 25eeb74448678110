FROM staged_load_forecast
