WITH counting AS (
    SELECT source, lower(country_code) AS country_key, ts, measures
    FROM landed WHERE country_code IS NOT NULL AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, country_key, ts
        ORDER BY import_date DESC, [coalesce(m, '-inf'::DOUBLE) FOR m IN measures] DESC)
),
outputs AS (SELECT list(column_no) AS places FROM production_types WHERE is_output)
SELECT country_key, date_trunc('hour', ts) AS hour_start,
       avg(measures[1]) FILTER (source = 'actual_load') AS actual_load,
       avg(measures[1]) FILTER (source = 'load_forecast') AS forecasted_load,
       avg(measures[1]) FILTER (source = 'wind_solar_forecast') AS solar_forecast,
       avg(list_sum(measures[2:3])) FILTER (source = 'wind_solar_forecast') AS wind_forecast,
       avg(measures[14]) AS solar_output,
       avg(list_sum(measures[17:18])) AS wind_output,
       avg(list_sum(list_select(measures, places))) FILTER (source = 'generation') AS total_output
FROM counting, outputs
GROUP BY ALL
