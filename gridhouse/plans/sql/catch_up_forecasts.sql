WITH held AS (
    SELECT source AS feed, lower(country_code) AS country_key, import_date AS logical_date,
           count(*) AS row_count, NULL::BIGINT AS response_id
    FROM landed WHERE source LIKE '%forecast' AND country_code IS NOT NULL GROUP BY ALL
)
FROM held
UNION ALL
SELECT feed, country_key, logical_date, count(*), response_id
FROM winning_points ANTI JOIN held USING (feed, country_key, logical_date)
WHERE feed LIKE '%forecast' AND logical_date BETWEEN '2024-03-28' AND '2024-04-03'
GROUP BY ALL
