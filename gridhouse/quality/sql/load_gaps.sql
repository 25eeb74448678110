SELECT country_code, ts AS last_seen,
       lead(ts) OVER (PARTITION BY country_code ORDER BY ts) AS next_seen,
       (epoch_us(next_seen) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM load_readings
QUALIFY gap_seconds > 3600
