WITH centred AS (
    SELECT *, median(actual_load) OVER (PARTITION BY country_code, hour(ts)) AS usual_load
    FROM load_readings
),
scaled AS (
    SELECT *, median(abs(actual_load - usual_load)) OVER (PARTITION BY country_code, hour(ts))
                  AS spread
    FROM centred
)
SELECT *, (actual_load - usual_load) / spread AS score
FROM scaled WHERE spread > 0 AND abs(actual_load - usual_load) > 8 * spread
