WITH peaks AS (
    FROM load_readings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_code, ts::DATE ORDER BY actual_load DESC, ts)
)
SELECT country_code, year(ts)::INT AS calendar_year,
       row_number() OVER (PARTITION BY country_code, year(ts) ORDER BY actual_load DESC, ts)::INT
           AS peak_rank,
       ts AS peak_ts, actual_load AS peak_load
FROM peaks
QUALIFY peak_rank <= 5
