WITH newest AS (
    SELECT feed AS source, max(import_date)::TIMESTAMP AS max_loaded_at
    FROM feeds LEFT JOIN landed ON source = feed GROUP BY feed
),
times AS (
    SELECT unnest(['2024-04-03 07:00', '2024-04-04 00:00', '2024-04-04 07:00'])::TIMESTAMP AS as_of
)
SELECT as_of, source, max_loaded_at, date_diff('second', max_loaded_at, as_of) AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 48 * 3600 THEN 'error'
            WHEN age_seconds > 24 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM times, newest
