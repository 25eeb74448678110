WITH totals AS (
    SELECT country_code, date_trunc('month', ts)::DATE AS month_start, measure_name, column_no,
           count(*) AS readings, avg(value) AS mean_output, sum(value) AS total_output
    FROM (FROM current_generation UNPIVOT (value FOR measure_name IN (COLUMNS('_actual_'))))
    JOIN production_types USING (measure_name)
    WHERE is_output GROUP BY ALL
)
SELECT * EXCLUDE (column_no),
       total_output / nullif(sum(total_output) OVER (PARTITION BY country_code, month_start), 0)
           AS share,
       row_number() OVER (
           PARTITION BY country_code, month_start ORDER BY total_output DESC, column_no
       )::INT AS mix_rank
FROM totals
