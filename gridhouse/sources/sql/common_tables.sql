WITH
feeds (feed, job, day_offset) AS (
    VALUES ('actual_load', 'actual_load', 0), ('generation', 'generation', 0),
           ('load_forecast', 'forecasts', 1), ('wind_solar_forecast', 'forecasts', 1)
),
feed_measures (feed, measure, measure_no) AS (
    VALUES ('actual_load', 'actual_load', 1), ('load_forecast', 'forecasted_load', 1),
           ('wind_solar_forecast', 'solar', 1), ('wind_solar_forecast', 'wind_offshore', 2),
           ('wind_solar_forecast', 'wind_onshore', 3)
    UNION ALL
    SELECT 'generation', measure_name, column_no FROM production_types
),

-- Landed rows with their import date, and with their measures also as one comparable list.
landed_load AS (
    SELECT country_code, ts, actual_load,
           make_date(year, month, day) AS import_date, [actual_load] AS measures
    FROM raw_actual_load
),
landed_load_forecast AS (
    SELECT country_code, ts, forecasted_load,
           make_date(year, month, day) AS import_date, [forecasted_load] AS measures
    FROM raw_load_forecast
),
landed_wind_solar AS (
    SELECT country_code, ts, solar, wind_offshore, wind_onshore,
           make_date(year, month, day) AS import_date,
           [solar, wind_offshore, wind_onshore] AS measures
    FROM raw_wind_solar_forecast
),
landed_generation AS (
    SELECT country_code, ts, COLUMNS('_actual_'),
           make_date(year, month, day) AS import_date, [*COLUMNS('_actual_')] AS measures
    FROM raw_generation
),
landed (source, country_code, ts, import_date, measures) AS (
    SELECT 'actual_load', country_code, ts, import_date, measures FROM landed_load
    UNION ALL
    SELECT 'load_forecast', country_code, ts, import_date, measures FROM landed_load_forecast
    UNION ALL
    SELECT 'wind_solar_forecast', country_code, ts, import_date, measures FROM landed_wind_solar
    UNION ALL
    SELECT 'generation', country_code, ts, import_date, measures FROM landed_generation
),

staged_load AS (SELECT DISTINCT * EXCLUDE (import_date, measures) FROM landed_load),
staged_load_forecast AS (
    SELECT DISTINCT * EXCLUDE (import_date, measures) FROM landed_load_forecast
),
staged_wind_solar AS (SELECT DISTINCT * EXCLUDE (import_date, measures) FROM landed_wind_solar),
staged_generation AS (SELECT DISTINCT * EXCLUDE (import_date, measures) FROM landed_generation),
forecast_fact AS (
    SELECT country_code, ts, forecasted_load AS load, solar, wind_offshore, wind_onshore
    FROM staged_load_forecast LEFT JOIN staged_wind_solar USING (country_code, ts)
),
facts (relation) AS (VALUES ('fct_actual_load'), ('fct_generation'), ('fct_forecast')),
fact_times (relation, ts) AS (
    SELECT 'fct_actual_load', ts FROM staged_load
    UNION ALL
    SELECT 'fct_generation', ts FROM staged_generation
    UNION ALL
    SELECT 'fct_forecast', ts FROM forecast_fact
),

-- The row that counts per area and instant: the latest import, then the greatest measures.
current_load AS (
    FROM landed_load WHERE country_code IS NOT NULL AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_code, ts ORDER BY import_date DESC, actual_load DESC NULLS LAST)
),
current_load_forecast AS (
    FROM landed_load_forecast WHERE country_code IS NOT NULL AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_code, ts ORDER BY import_date DESC, forecasted_load DESC NULLS LAST)
),
current_wind_solar AS (
    FROM landed_wind_solar WHERE country_code IS NOT NULL AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_code, ts
        ORDER BY import_date DESC, [coalesce(m, '-inf'::DOUBLE) FOR m IN measures] DESC)
),
current_generation AS (
    FROM landed_generation WHERE country_code IS NOT NULL AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_code, ts
        ORDER BY import_date DESC, [coalesce(m, '-inf'::DOUBLE) FOR m IN measures] DESC)
),

-- The same among rows without nulls.
load_readings AS (
    SELECT country_code, ts, first(actual_load ORDER BY import_date DESC, actual_load DESC)
               AS actual_load
    FROM landed_load WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
forecast_readings AS (
    SELECT country_code, ts, first(forecasted_load ORDER BY import_date DESC, forecasted_load DESC)
               AS forecasted_load
    FROM landed_load_forecast WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
load_hours AS (
    SELECT country_code, date_trunc('hour', ts) AS hour_start,
           count(*) AS readings, avg(actual_load) AS hourly_load
    FROM load_readings GROUP BY ALL
),

requested AS (
    SELECT DISTINCT run_id, ds, started_at, feed, day_offset, trim(item, ' ') AS country_code
    FROM scheduled_runs JOIN feeds USING (job), unnest(string_split(country_codes, ',')) AS _(item)
    WHERE trim(item, ' ') <> ''
),
answers AS (
    SELECT DISTINCT ON (response_id) *, lower(country_code) AS country_key FROM responses
),
-- The points of successful responses that lie in the day asked for.
offered_points AS (
    SELECT * EXCLUDE (point), point.ts AS ts, point.readings AS readings
    FROM (SELECT * EXCLUDE (points), unnest(points) AS point FROM answers) JOIN feeds USING (feed)
    WHERE failure IS NULL AND point.ts::DATE = logical_date + day_offset
),
-- Those of each country-day's newest response that can be landed.
winning_points AS (
    FROM offered_points WHERE feed <> 'generation' OR len(headers) >= 19
    QUALIFY 1 = rank() OVER (
        PARTITION BY feed, country_key, logical_date ORDER BY fetched_at DESC, response_id DESC)
),
-- The same among the responses that a scheduled run asked for.
requested_points AS (
    FROM offered_points AS p
    SEMI JOIN requested AS r ON r.run_id = p.run_id AND r.feed = p.feed
                            AND lower(r.country_code) = country_key AND ds = logical_date::VARCHAR
    WHERE feed <> 'generation' OR len(headers) >= 19
    QUALIFY 1 = rank() OVER (
        PARTITION BY feed, country_key, logical_date ORDER BY fetched_at DESC, response_id DESC)
)
