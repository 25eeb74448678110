SELECT ts, country_code,
       readings[1] AS biomass_actual_aggregated,
       readings[2] AS fossil_brown_coal_lignite_actual_aggregated,
       readings[3] AS fossil_gas_actual_aggregated,
       readings[4] AS fossil_hard_coal_actual_aggregated,
       readings[5] AS fossil_oil_actual_aggregated,
       readings[6] AS geothermal_actual_aggregated,
       readings[7] AS hydro_pumped_storage_actual_aggregated,
       readings[8] AS hydro_pumped_storage_actual_consumption,
       readings[9] AS hydro_run_of_river_and_poundage_actual_aggregated,
       readings[10] AS hydro_water_reservoir_actual_aggregated,
       readings[11] AS nuclear_actual_aggregated,
       readings[12] AS other_actual_aggregated,
       readings[13] AS other_renewable_actual_aggregated,
       readings[14] AS solar_actual_aggregated,
       readings[15] AS solar_actual_consumption,
       readings[16] AS waste_actual_aggregated,
       readings[17] AS wind_offshore_actual_aggregated,
       readings[18] AS wind_onshore_actual_aggregated,
       readings[19] AS wind_onshore_actual_consumption,
       year(logical_date)::INT AS year, month(logical_date)::INT AS month,
       day(logical_date)::INT AS day, response_id, fetched_at
FROM requested_points
WHERE feed = 'generation'
