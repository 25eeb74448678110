WITH runs (as_of) AS (
    VALUES (TIMESTAMP '2024-03-29 07:00'), (TIMESTAMP '2024-04-03 07:00'),
           (TIMESTAMP '2024-04-05 07:00')
),
seen AS (FROM runs JOIN landed ON import_date <= as_of),
sources AS (
    SELECT as_of, source, date_diff('second', max(import_date), as_of) / 3600 AS age,
           bool_or(ts IS NULL OR country_code IS NULL
                   OR (source = 'actual_load' AND measures[1] IS NULL)) AS has_null
    FROM seen GROUP BY as_of, source
),
gates AS (
    SELECT as_of,
           CASE WHEN count(source) < 4 OR max(age) > 48 THEN 'error'
                WHEN max(age) > 24 THEN 'warn' ELSE 'pass' END AS freshness,
           CASE WHEN freshness = 'error' THEN 'skipped'
                WHEN bool_or(has_null) THEN 'error' ELSE 'pass' END AS not_null
    FROM runs LEFT JOIN sources USING (as_of) GROUP BY as_of
),
staged AS (SELECT DISTINCT as_of, source, country_code, ts, measures FROM seen),
sizes (as_of, step, size) AS (
    SELECT as_of, 'stg_' || source, count(*) FROM staged GROUP BY ALL
    UNION ALL
    SELECT as_of, 'fct_' || source, count(*) FROM staged GROUP BY ALL
    UNION ALL
    SELECT as_of, 'fct_forecast', count(*)
    FROM (FROM staged WHERE source = 'load_forecast')
    LEFT JOIN (FROM staged WHERE source = 'wind_solar_forecast') USING (as_of, country_code, ts)
    GROUP BY ALL
    UNION ALL
    SELECT as_of, 'dim_date', make_date(year(as_of) + 1, 1, 1) - DATE '2016-01-01' FROM runs
),
steps AS (
    SELECT as_of, not_null = 'pass' AS built,
           unnest(['stg_actual_load', 'stg_load_forecast', 'stg_wind_solar_forecast',
                   'stg_generation', 'fct_actual_load', 'fct_generation', 'fct_forecast',
                   'dim_date']) AS step
    FROM gates
)
SELECT as_of, step, if(built, 'built', 'skipped') AS status,
       last_value(if(built, size, NULL) IGNORE NULLS) OVER (PARTITION BY step ORDER BY as_of)
           AS row_count
FROM steps LEFT JOIN sizes USING (as_of, step)
UNION ALL
SELECT as_of, unnest(['freshness', 'not_null']), unnest([freshness, not_null]), NULL FROM gates
