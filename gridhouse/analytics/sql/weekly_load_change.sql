WITH weeks AS (
    SELECT country_code, date_trunc('week', ts)::DATE AS week_start, isoyear(ts)::INT AS iso_year,
           week(ts)::INT AS iso_week, count(*) AS readings, avg(actual_load) AS mean_load
    FROM load_readings GROUP BY ALL
)
SELECT w.*, p.mean_load AS previous_mean, w.mean_load / nullif(p.mean_load, 0) AS load_ratio
FROM weeks AS w
LEFT JOIN weeks AS p ON p.country_code = w.country_code AND p.week_start = w.week_start - 7
