WITH forecasts AS (
    SELECT ts, unnest(['load', 'solar', 'wind_offshore', 'wind_onshore']) AS series,
           unnest([load, solar, wind_offshore, wind_onshore]) AS value
    FROM forecast_fact
),
cells (relation, series, ts, value) AS (
    SELECT 'fct_actual_load', 'actual_load', ts, actual_load FROM staged_load
    UNION ALL
    SELECT 'fct_generation', measure_name, ts, measures[column_no]
    FROM (SELECT DISTINCT country_code, ts, measures FROM landed_generation), production_types
    UNION ALL
    SELECT 'fct_forecast', series, ts, value FROM forecasts
    UNION ALL
    SELECT 'vw_forecast_by_type', if(series = 'load', 'consumption', series), ts, value
    FROM forecasts
)
SELECT relation, series, date_trunc('hour', ts) AS hour_start,
       count(*) AS row_count, sum(value) AS value_sum
FROM cells
WHERE ts >= TIMESTAMP '2024-03-27 18:00' AND ts < TIMESTAMP '2024-04-03 06:00'
GROUP BY ALL
