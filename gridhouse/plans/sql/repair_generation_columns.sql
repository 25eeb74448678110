WITH labels AS (SELECT list(provider_label ORDER BY column_no) AS labels FROM production_types),
layouts AS (
    SELECT country_key, headers[:19] AS layout
    FROM answers WHERE feed = 'generation' AND failure IS NULL AND len(headers) >= 19
    GROUP BY country_key, headers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_key ORDER BY count(*) DESC, max(response_id) DESC)
),
moved AS (
    SELECT *, layout IS NOT NULL AND layout IS DISTINCT FROM labels AS repaired,
           [measures[list_position(coalesce(layout, labels), label)] FOR label IN labels] AS placed
    FROM landed_generation CROSS JOIN labels LEFT JOIN layouts ON country_key = lower(country_code)
)
SELECT ts, country_code,
       placed[1] AS biomass_actual_aggregated,
       placed[2] AS fossil_brown_coal_lignite_actual_aggregated,
       placed[3] AS fossil_gas_actual_aggregated,
       placed[4] AS fossil_hard_coal_actual_aggregated,
       placed[5] AS fossil_oil_actual_aggregated,
       placed[6] AS geothermal_actual_aggregated,
       placed[7] AS hydro_pumped_storage_actual_aggregated,
       placed[8] AS hydro_pumped_storage_actual_consumption,
       placed[9] AS hydro_run_of_river_and_poundage_actual_aggregated,
       placed[10] AS hydro_water_reservoir_actual_aggregated,
       placed[11] AS nuclear_actual_aggregated,
       placed[12] AS other_actual_aggregated,
       placed[13] AS other_renewable_actual_aggregated,
       placed[14] AS solar_actual_aggregated,
       placed[15] AS solar_actual_consumption,
       placed[16] AS waste_actual_aggregated,
       placed[17] AS wind_offshore_actual_aggregated,
       placed[18] AS wind_onshore_actual_aggregated,
       placed[19] AS wind_onshore_actual_consumption,
       year(import_date)::INT AS year, month(import_date)::INT AS month,
       day(import_date)::INT AS day, repaired
FROM moved
