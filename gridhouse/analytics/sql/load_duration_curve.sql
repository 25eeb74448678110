WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY actual_load DESC) AS place
    FROM load_readings
),
wanted AS (
    SELECT *, greatest(1, (pct * readings + 99) // 100) AS place
    FROM (SELECT country_code, count(*) AS readings FROM load_readings GROUP BY ALL),
         range(101) AS _(pct)
)
SELECT country_code, pct::INT AS pct, readings, actual_load AS load_level
FROM wanted JOIN ranked USING (country_code, place)
