WITH deliveries AS (
    SELECT source, (import_date - (ts::DATE - day_offset))::INT AS delay_days,
           import_date = min(import_date) OVER (PARTITION BY source, country_code, ts) AS is_first,
           import_date > min(import_date) OVER (PARTITION BY source, country_code, ts, measures)
               AS is_copy
    FROM (SELECT DISTINCT * FROM landed) JOIN feeds ON source = feed
    WHERE country_code IS NOT NULL AND ts IS NOT NULL
)
SELECT source, delay_days, count(*) FILTER (is_first) AS first_count,
       count(*) FILTER (is_copy) AS copy_count,
       count(*) FILTER (NOT is_first AND NOT is_copy) AS revision_count
FROM deliveries GROUP BY ALL
