WITH changes AS (
    SELECT b.country_code, b.ts, b.actual_load - a.actual_load AS ramp
    FROM load_readings AS a
    JOIN load_readings AS b ON a.country_code = b.country_code AND a.ts + INTERVAL 1 HOUR = b.ts
)
SELECT country_code, ts::DATE AS utc_day, count(*) AS ramps,
       max(ramp) AS max_ramp, first(ts ORDER BY ramp DESC, ts) AS max_ramp_ts,
       min(ramp) AS min_ramp, first(ts ORDER BY ramp, ts) AS min_ramp_ts
FROM changes GROUP BY ALL
