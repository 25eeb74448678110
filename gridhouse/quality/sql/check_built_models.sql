WITH rules (model, rule_name) AS (
    SELECT 'stg_' || feed, 'unique' FROM feeds
    UNION ALL
    SELECT relation, unnest(['not_null', 'in_calendar']) FROM facts
),
tested (model, rule_name, fails) AS (
    SELECT 'stg_' || source, 'unique',
           country_code IS NOT NULL AND count(ts) OVER (PARTITION BY source, country_code, ts) > 1
    FROM (SELECT DISTINCT source, country_code, ts, measures FROM landed)
    UNION ALL
    SELECT relation, 'not_null', ts IS NULL FROM fact_times
    UNION ALL
    SELECT relation, 'in_calendar', ts IS NOT NULL AND year(ts) NOT BETWEEN 2016 AND 2024
    FROM fact_times
)
SELECT model, rule_name, count(fails) AS row_count, count(*) FILTER (fails) AS failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM rules LEFT JOIN tested USING (model, rule_name)
GROUP BY model, rule_name
