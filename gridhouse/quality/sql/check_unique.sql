SELECT source, 'country_ts' AS rule_name, country_code, ts,
       count(*) AS row_count, count(DISTINCT measures) AS variants
FROM landed WHERE ts IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT source, 'ts', NULL, ts, count(*), count(DISTINCT measures)
FROM landed WHERE ts IS NOT NULL GROUP BY ALL HAVING count(*) > 1
