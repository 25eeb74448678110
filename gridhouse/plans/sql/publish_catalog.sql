WITH generation_measures AS (
    SELECT list(measure_name ORDER BY column_no) AS names FROM production_types
),
measured (feed, names) AS (
    VALUES ('actual_load', ['actual_load']), ('load_forecast', ['forecasted_load']),
           ('wind_solar_forecast', ['solar', 'wind_offshore', 'wind_onshore']),
           ('generation', (FROM generation_measures))
),
sized AS (SELECT *, (SELECT count(*) FROM landed WHERE source = feed) AS size FROM measured)
SELECT 'raw' AS layer, feed AS relation, 'table' AS kind,
       ['ts', 'country_code'] || names || ['year', 'month', 'day'] AS column_names,
       size AS row_count
FROM sized
UNION ALL
SELECT 'raw', 'vw_' || feed, 'view', ['country_code', 'ts'] || names || ['import_date'], size
FROM sized
UNION ALL
SELECT 'modelled', *, 0 FROM (
    VALUES ('fct_actual_load', 'table', ['ts', 'actual_load']),
           ('fct_generation', 'table', ['ts'] || (FROM generation_measures)),
           ('fct_forecast', 'table', ['ts', 'load', 'solar', 'wind_offshore', 'wind_onshore']),
           ('dim_date', 'table', ['date', 'day', 'month', 'short_month', 'calendar_month_number',
                                  'calendar_year', 'quarter', 'iso_week_number']),
           ('vw_forecast_by_type', 'view', ['ts', 'type', 'load'])
)
