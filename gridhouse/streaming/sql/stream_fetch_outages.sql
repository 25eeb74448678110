WITH fetches AS (
    SELECT *, count(*) FILTER (failure IS NULL) OVER in_order AS successes,
           min(fetched_at) FILTER (failure IS NULL)
               OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM answers
    WINDOW in_order AS (PARTITION BY feed, country_key ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, feed, country_key,
       min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
       count(*) AS failures, recovered_at
FROM fetches WHERE failure IS NOT NULL GROUP BY feed, country_key, successes, recovered_at
