WITH newest AS (
    FROM offered_points WHERE feed = 'generation'
    QUALIFY 1 = rank() OVER (
        PARTITION BY country_key, logical_date ORDER BY fetched_at DESC, response_id DESC)
),
cells AS (
    SELECT response_id, country_code, ts, unnest(headers) AS header, unnest(readings) AS reading
    FROM newest
)
SELECT response_id, country_code, ts, coalesce(measure_name, header) AS measure,
       measure_name IS NOT NULL AS known, reading
FROM cells LEFT JOIN production_types ON header = provider_label
WHERE header IS NOT NULL AND reading IS NOT NULL
