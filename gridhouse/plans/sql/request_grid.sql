SELECT run_id, feed, country_code, logical_date,
       (logical_date + day_offset)::TIMESTAMP AS window_start,
       (logical_date + day_offset + 1)::TIMESTAMP AS window_end,
       feed || strftime(logical_date, '/year=%Y/month=%m/day=%d/')
            || feed || '_' || lower(country_code) || '.parquet' AS object_name
FROM (SELECT *, try_cast(ds AS DATE) AS logical_date FROM requested)
WHERE logical_date::VARCHAR = ds AND len(ds) = 10
