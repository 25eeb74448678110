SELECT country_code, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       CASE count(value) WHEN 0 THEN 'absent' WHEN count(*) THEN 'complete' ELSE 'patchy' END
           AS presence
FROM staged_generation UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('_actual_')))
GROUP BY country_code, measure
