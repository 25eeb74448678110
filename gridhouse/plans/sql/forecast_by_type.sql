SELECT ts, unnest(['consumption', 'solar', 'wind_offshore', 'wind_onshore']) AS type,
       unnest([load, solar, wind_offshore, wind_onshore]) AS load
FROM forecast_fact
ORDER BY ts NULLS FIRST, type
