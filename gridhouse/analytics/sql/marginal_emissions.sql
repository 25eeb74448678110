WITH changes AS (
    SELECT late.country_code, late.ts,
           sum(early.measures[column_no] ORDER BY column_no) AS earlier_total,
           sum(late.measures[column_no] ORDER BY column_no) AS later_total,
           sum(late.measures[column_no] - early.measures[column_no]) AS x,
           sum((late.measures[column_no] - early.measures[column_no]) * co2_factor) AS y
    FROM current_generation AS late
    JOIN current_generation AS early
      ON early.country_code = late.country_code AND early.ts = late.ts - INTERVAL 1 HOUR
    JOIN production_types ON is_output AND co2_factor IS NOT NULL
    WHERE early.measures[column_no] IS NOT NULL AND late.measures[column_no] IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, date_trunc('month', ts)::DATE AS month_start, count(*) AS pairs,
       sum(x * y) / nullif(sum(x * x), 0) AS marginal_factor
FROM changes
WHERE least(earlier_total, later_total) > 0
  AND greatest(earlier_total, later_total) <= 2 * least(earlier_total, later_total)
GROUP BY ALL
