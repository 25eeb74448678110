WITH newest AS (
    SELECT source, country_code, max(import_date)::TIMESTAMP AS max_loaded_at
    FROM landed WHERE country_code IS NOT NULL GROUP BY ALL
),
expected AS (SELECT DISTINCT feed AS source, country_code FROM feeds, newest)
SELECT source, country_code, max_loaded_at,
       date_diff('second', max_loaded_at, TIMESTAMP '2024-04-03 07:00') AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 48 * 3600 THEN 'error'
            WHEN age_seconds > 24 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM expected LEFT JOIN newest USING (source, country_code)
