WITH RECURSIVE days AS (
    SELECT country_code, list((ts, actual_load) ORDER BY ts) AS series
    FROM load_readings GROUP BY country_code, ts::DATE HAVING count(DISTINCT actual_load) >= 12
),
links AS (
    SELECT DISTINCT a.country_code AS here, b.country_code AS there
    FROM days AS a JOIN days AS b USING (series)
),
reached (country_code, here) AS (
    SELECT DISTINCT country_code, country_code FROM load_readings
    UNION
    SELECT country_code, there FROM reached JOIN links USING (here)
)
SELECT country_code, min(here) AS group_code, count(*) AS group_size FROM reached GROUP BY ALL
