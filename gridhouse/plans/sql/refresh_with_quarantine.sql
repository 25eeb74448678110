WITH judged AS (
    SELECT source, import_date,
           ts IS NULL OR country_code IS NULL
               OR (source = 'actual_load' AND measures[1] IS NULL) AS broken,
           row_number() OVER (
               PARTITION BY source, country_code, ts, measures ORDER BY import_date) AS copy_no
    FROM landed
)
SELECT source, import_date, count(*) AS landed_rows,
       count(*) FILTER (broken) AS quarantined_rows,
       count(*) FILTER (NOT broken AND copy_no = 1) AS staged_rows,
       count(*) FILTER (NOT broken AND copy_no > 1) AS duplicate_rows
FROM judged GROUP BY ALL
