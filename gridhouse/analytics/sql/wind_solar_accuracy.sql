WITH compared AS (
    SELECT country_code, unnest(['solar', 'wind']) AS technology,
           unnest([solar, list_sum([wind_offshore, wind_onshore])]) AS forecast,
           unnest([solar_actual_aggregated,
                   list_sum([wind_offshore_actual_aggregated, wind_onshore_actual_aggregated])])
               AS actual
    FROM current_wind_solar JOIN current_generation USING (country_code, ts)
)
SELECT country_code, technology, count(*) AS pairs, avg(forecast - actual) AS bias,
       avg(abs(forecast - actual)) AS mae,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS relative_mae
FROM compared WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY ALL
