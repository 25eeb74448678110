WITH closest AS (
    SELECT country_code, count(*) AS pairs, measure_name AS closest_measure,
           column_no - 14 AS column_offset,
           sum(abs(solar - coalesce(g.measures[column_no], 0))) / sum(abs(solar)) AS relative_error
    FROM current_wind_solar JOIN current_generation AS g USING (country_code, ts), production_types
    WHERE solar IS NOT NULL
    GROUP BY country_code, measure_name, column_no
    HAVING sum(abs(solar)) > 0
    QUALIFY 1 = row_number() OVER (PARTITION BY country_code ORDER BY relative_error, column_no)
)
SELECT * REPLACE (if(relative_error < 0.5, closest_measure, NULL) AS closest_measure,
                  if(relative_error < 0.5, column_offset, NULL) AS column_offset)
FROM closest
