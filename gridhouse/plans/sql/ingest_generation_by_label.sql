WITH labels AS (SELECT list(provider_label ORDER BY column_no) AS labels FROM production_types),
newest AS (
    SELECT *, [readings[list_position(headers, label)] FOR label IN labels] AS named
    FROM offered_points, labels WHERE feed = 'generation'
    QUALIFY 1 = rank() OVER (
        PARTITION BY country_key, logical_date ORDER BY fetched_at DESC, response_id DESC)
)
SELECT ts, country_code,
       named[1] AS biomass_actual_aggregated,
       named[2] AS fossil_brown_coal_lignite_actual_aggregated,
       named[3] AS fossil_gas_actual_aggregated,
       named[4] AS fossil_hard_coal_actual_aggregated,
       named[5] AS fossil_oil_actual_aggregated,
       named[6] AS geothermal_actual_aggregated,
       named[7] AS hydro_pumped_storage_actual_aggregated,
       named[8] AS hydro_pumped_storage_actual_consumption,
       named[9] AS hydro_run_of_river_and_poundage_actual_aggregated,
       named[10] AS hydro_water_reservoir_actual_aggregated,
       named[11] AS nuclear_actual_aggregated,
       named[12] AS other_actual_aggregated,
       named[13] AS other_renewable_actual_aggregated,
       named[14] AS solar_actual_aggregated,
       named[15] AS solar_actual_consumption,
       named[16] AS waste_actual_aggregated,
       named[17] AS wind_offshore_actual_aggregated,
       named[18] AS wind_onshore_actual_aggregated,
       named[19] AS wind_onshore_actual_consumption,
       year(logical_date)::INT AS year, month(logical_date)::INT AS month,
       day(logical_date)::INT AS day
FROM newest
