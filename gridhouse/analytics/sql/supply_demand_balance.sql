WITH supply AS (
    SELECT country_code, ts,
           coalesce(list_sum([*COLUMNS('_actual_aggregated')]), 0) AS produced,
           coalesce(list_sum([*COLUMNS('_actual_consumption')]), 0) AS consumed
    FROM current_generation WHERE list_count(measures) > 0
),
balances AS (
    SELECT country_code, ts, produced, actual_load, produced - consumed - actual_load AS balance
    FROM supply FULL JOIN (FROM current_load WHERE actual_load IS NOT NULL) USING (country_code, ts)
)
SELECT country_code, ts::DATE AS utc_day, count(balance) AS matched,
       count(*) FILTER (produced IS NULL) AS load_only,
       count(*) FILTER (actual_load IS NULL) AS generation_only,
       count(*) FILTER (balance < 0) AS deficit_instants,
       avg(balance) AS mean_balance, min(balance) AS min_balance
FROM balances GROUP BY ALL
