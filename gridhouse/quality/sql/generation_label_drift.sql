WITH checked AS (
    SELECT country_key, logical_date, headers,
           unnest(generate_series(1, greatest(19, len(headers))))::INT AS column_no
    FROM answers WHERE feed = 'generation' AND failure IS NULL AND headers IS NOT NULL
)
SELECT country_key, column_no, headers[column_no] AS found_label, provider_label AS expected_label,
       count(*) AS response_count, min(logical_date) AS first_date, max(logical_date) AS last_date
FROM checked LEFT JOIN production_types USING (column_no)
WHERE headers[column_no] IS DISTINCT FROM provider_label
GROUP BY ALL
