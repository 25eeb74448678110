WITH outcomes AS (
    SELECT run_id, feed, country_key, started_at, count(response_id) AS replies,
           min(epoch_us(fetched_at) - epoch_us(started_at)) FILTER (failure IS NULL) / 1e6 AS wait
    FROM (SELECT DISTINCT run_id, feed, lower(country_code) AS country_key, started_at
          FROM requested)
    LEFT JOIN answers USING (run_id, feed, country_key)
    GROUP BY ALL
)
SELECT feed, started_at::DATE AS run_day, count(*) AS requests, count(wait) AS served,
       count(*) FILTER (replies > 0 AND wait IS NULL) AS failed,
       count(*) FILTER (replies = 0) AS unanswered,
       count(*) FILTER (replies > 1) AS retried, median(wait) AS median_wait
FROM outcomes GROUP BY ALL
