WITH steps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (
        PARTITION BY source, country_code, utc_day ORDER BY ts) AS step
    FROM (SELECT DISTINCT source, country_code, ts::DATE AS utc_day, ts FROM landed
          WHERE country_code IS NOT NULL AND ts IS NOT NULL AND list_count(measures) > 0)
),
counted AS (
    SELECT *, count(step) OVER (PARTITION BY source, country_code, utc_day, step) AS times
    FROM steps
),
regular_days AS (
    SELECT source, country_code, utc_day, first(step ORDER BY times DESC, step) AS usual_step
    FROM counted GROUP BY ALL HAVING max(times) >= 2 AND 2 * max(times) > count(step)
)
SELECT source, country_code, lag(utc_day) OVER in_time AS last_old_day, utc_day AS first_new_day,
       lag(usual_step) OVER in_time AS old_step_micros, usual_step AS new_step_micros
FROM regular_days
WINDOW in_time AS (PARTITION BY source, country_code ORDER BY utc_day)
QUALIFY old_step_micros <> new_step_micros
