FROM staged_wind_solar
