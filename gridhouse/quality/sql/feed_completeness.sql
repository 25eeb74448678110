WITH present AS (
    SELECT DISTINCT source, country_code, ts::DATE AS utc_day, ts FROM landed
    WHERE country_code IS NOT NULL AND ts IS NOT NULL AND list_count(measures) > 0
),
steps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (
        PARTITION BY source, country_code, utc_day ORDER BY ts) AS step
    FROM present
),
usual AS (
    SELECT source, country_code, utc_day, first(step ORDER BY times DESC, step) AS usual_step_micros
    FROM (SELECT * EXCLUDE (ts), count(*) AS times FROM steps WHERE step > 0 GROUP BY ALL)
    GROUP BY ALL
),
days AS (
    SELECT source, country_code,
           unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY))::DATE AS utc_day
    FROM present GROUP BY source, country_code
)
SELECT source, country_code, utc_day, count(ts) AS instants,
       count(DISTINCT hour(ts))::INT AS hours_covered, usual_step_micros
FROM days
LEFT JOIN present USING (source, country_code, utc_day)
LEFT JOIN usual USING (source, country_code, utc_day)
GROUP BY ALL
