WITH holds AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY country_code ORDER BY ts), ts + INTERVAL 1 HOUR)
                  AS held_until
    FROM load_readings
),
split AS (
    SELECT country_code, actual_load, ts::DATE + ahead::INT AS utc_day,
           (epoch_us(least(held_until, utc_day + 1)) - epoch_us(greatest(ts, utc_day))) / 3.6e9
               AS hours
    FROM holds, range(2) AS _(ahead)
)
SELECT country_code, utc_day, sum(hours) AS covered_hours, sum(actual_load * hours) AS energy,
       energy / covered_hours AS mean_load
FROM split WHERE hours > 0 GROUP BY country_code, utc_day
