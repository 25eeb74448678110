WITH fetches AS (
    SELECT *, lag(response_id) OVER (
        PARTITION BY feed, logical_date, country_key ORDER BY fetched_at, response_id
    ) AS previous_id
    FROM answers WHERE failure IS NULL
),
readings AS (
    SELECT id, point.ts AS ts, unnest(headers) AS header, unnest(point.readings) AS reading
    FROM (SELECT response_id AS id, headers, unnest(points) AS point FROM fetches)
),
cells AS (
    SELECT id, ts, header, max(reading) AS reading
    FROM readings WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
compared AS (
    FROM (SELECT response_id, ts, header, reading AS new_value
          FROM fetches JOIN cells ON id = response_id)
    FULL JOIN (SELECT response_id, ts, header, reading AS old_value
               FROM fetches JOIN cells ON id = previous_id) USING (response_id, ts, header)
)
SELECT response_id, feed, previous_id,
       count(new_value) FILTER (old_value IS NULL) AS added,
       count(old_value) FILTER (new_value IS NULL) AS removed,
       count(*) FILTER (new_value <> old_value) AS revised,
       count(*) FILTER (new_value = old_value) AS unchanged
FROM fetches LEFT JOIN compared USING (response_id)
GROUP BY ALL
