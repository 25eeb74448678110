SELECT * EXCLUDE (measures) REPLACE (import_date::TIMESTAMP AS import_date)
FROM landed_load
