WITH counts AS (
    SELECT feed,
           count(source) FILTER (ts IS NULL) AS ts,
           count(source) FILTER (country_code IS NULL) AS country_code,
           count(source) FILTER (measures[1] IS NULL) AS actual_load
    FROM feeds LEFT JOIN landed ON source = feed GROUP BY feed
)
SELECT feed AS source, column_name, failures, if(failures > 0, 'fail', 'pass') AS status
FROM counts UNPIVOT (failures FOR column_name IN (ts, country_code, actual_load))
WHERE column_name <> 'actual_load' OR feed = 'actual_load'
