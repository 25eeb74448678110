SELECT feed, country_key, logical_date, response_id, fetched_at, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM winning_points GROUP BY ALL
