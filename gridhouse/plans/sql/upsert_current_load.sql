SELECT country_code, ts,
       first(actual_load ORDER BY import_date DESC, actual_load DESC) AS actual_load,
       min(import_date) AS first_import_date, max(import_date) AS last_import_date
FROM landed_load WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
