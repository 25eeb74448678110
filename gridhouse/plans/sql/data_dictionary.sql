WITH titles (feed, relation_description) AS (
    VALUES ('actual_load', 'Actual Total Load'), ('load_forecast', 'Day-Ahead Total Load Forecast'),
           ('wind_solar_forecast', 'Day-ahead Generation Forecasts for Wind and Solar'),
           ('generation', 'Installed Generation Capacity Aggregated')
),
descriptions (column_name, description) AS (
    VALUES ('ts', 'Timestamp'), ('country_code', 'Country Code'),
           ('actual_load', 'Actual Total Load'), ('forecasted_load', 'Forecasted Load'),
           ('solar', 'Forecasted Solar Generation'),
           ('wind_offshore', 'Forecasted Wind (Offshore) Generation'),
           ('wind_onshore', 'Forecasted Wind (Onshore) Generation')
    UNION ALL
    SELECT measure_name,
           regexp_replace(provider_label, ' / (.*)', ' (\1)')
               .replace('Coal Lignite', 'Coal / Lignite')
               .replace(' Of ', ' of ').replace(' And ', ' and ')
    FROM production_types
),
view_columns (feed, column_name, column_no) AS (
    SELECT feed, unnest(['country_code', 'ts', 'import_date']), unnest([1, 2, last_no + 3])
    FROM (SELECT feed, max(measure_no) AS last_no FROM feed_measures GROUP BY feed)
    UNION ALL
    SELECT feed, measure, measure_no + 2 FROM feed_measures
)
SELECT 'vw_' || feed AS relation, column_name, column_no, relation_description, description,
       column_name IN ('ts', 'country_code', 'actual_load') AS tested_not_null,
       count(source) AS row_count,
       count(source) FILTER (CASE column_name WHEN 'country_code' THEN country_code IS NULL
                                              WHEN 'ts' THEN ts IS NULL
                                              WHEN 'import_date' THEN false
                                              ELSE measures[column_no - 2] IS NULL END) AS null_count
FROM view_columns JOIN titles USING (feed) LEFT JOIN descriptions USING (column_name)
LEFT JOIN landed ON source = feed
GROUP BY ALL
