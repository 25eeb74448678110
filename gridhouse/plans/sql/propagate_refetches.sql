WITH fetched AS (
    SELECT feed, country_code, ts,
           [readings[n] FOR n IN CASE feed
               WHEN 'generation' THEN range(1, 20)
               WHEN 'actual_load' THEN [list_position(headers, 'Actual Load')]
               WHEN 'load_forecast' THEN [list_position(headers, 'Forecasted Load')]
               ELSE [list_position(headers, label)
                     FOR label IN ['Solar', 'Wind Onshore', 'Wind Offshore']] END] AS measures
    FROM winning_points
),
states (feed, country_code, ts, measures, was, is_now) AS (
    SELECT source, country_code, ts, measures, true, NOT EXISTS (
        FROM winning_points
        WHERE feed = source AND country_key = lower(landed.country_code) AND logical_date = import_date)
    FROM landed
    UNION ALL
    SELECT *, false, true FROM fetched
),
staged AS (
    SELECT feed, ts, bool_or(was) AS was, bool_or(is_now) AS is_now
    FROM states GROUP BY feed, country_code, ts, measures
)
SELECT feed, ts::DATE AS utc_day, count(*) FILTER (NOT was) AS added,
       count(*) FILTER (NOT is_now) AS removed, count(*) FILTER (was AND is_now) AS kept
FROM staged GROUP BY ALL
