WITH outputs AS (
    SELECT country_code, ts, is_renewable, co2_factor,
           if(is_output AND measures[column_no] > 0, measures[column_no], NULL) AS output
    FROM current_generation, production_types
)
SELECT country_code, ts::DATE AS utc_day, count(DISTINCT ts) AS instants,
       sum(output * is_renewable::INT) / sum(output) AS renewable_share,
       sum(output * (co2_factor IS NOT NULL)::INT) / sum(output) AS rated_share,
       sum(output * co2_factor) / sum(output) FILTER (co2_factor IS NOT NULL) AS carbon_intensity
FROM outputs GROUP BY ALL
