WITH imports AS (
    SELECT country_code, ts, import_date, max(actual_load) AS actual_load
    FROM landed_load WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
changes AS (
    FROM imports
    QUALIFY actual_load IS DISTINCT FROM
        lag(actual_load) OVER (PARTITION BY country_code, ts ORDER BY import_date)
)
SELECT country_code, ts, (row_number() OVER reading)::INT AS version, actual_load,
       import_date AS valid_from, lead(import_date) OVER reading AS valid_to
FROM changes
WINDOW reading AS (PARTITION BY country_code, ts ORDER BY import_date)
