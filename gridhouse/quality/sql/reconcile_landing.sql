WITH provider AS (
    SELECT country_key, logical_date, ts,
           list_sort(list(DISTINCT readings[list_position(headers, 'Actual Load')])) AS offered
    FROM winning_points WHERE feed = 'actual_load' GROUP BY ALL
),
landing AS (
    SELECT lower(country_code) AS country_key, import_date AS logical_date, ts,
           list_sort(list(DISTINCT actual_load)) AS held
    FROM landed_load WHERE ts IS NOT NULL GROUP BY ALL
),
winners AS (
    SELECT DISTINCT country_key, logical_date, response_id
    FROM winning_points WHERE feed = 'actual_load'
)
SELECT country_key, logical_date, response_id,
       count(*) FILTER (offered IS NOT DISTINCT FROM held) AS same_count,
       count(offered) FILTER (held IS NOT NULL AND offered IS DISTINCT FROM held) AS changed_count,
       count(*) FILTER (held IS NULL) AS provider_only,
       count(*) FILTER (offered IS NULL) AS landing_only
FROM (FROM provider FULL JOIN landing USING (country_key, logical_date, ts))
JOIN winners USING (country_key, logical_date)
GROUP BY ALL
