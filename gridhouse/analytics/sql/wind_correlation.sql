WITH areas AS (
    SELECT country, country_code, date_trunc('hour', ts) AS hour_start,
           avg(wind_onshore_actual_aggregated) AS wind
    FROM current_generation JOIN countries ON country = country_code[:2]
    WHERE wind_onshore_actual_aggregated IS NOT NULL GROUP BY ALL
),
winds AS (SELECT country, hour_start, sum(wind) AS wind FROM areas GROUP BY ALL),
leaders AS (SELECT *, unnest([0, 6, 12, 24]) AS lag_hours FROM winds)
SELECT a.country AS country_a, b.country AS country_b, lag_hours, count(*) AS paired_hours,
       if(min(a.wind) < max(a.wind) AND min(b.wind) < max(b.wind), corr(a.wind, b.wind), NULL)
           AS correlation
FROM leaders AS a
JOIN winds AS b ON b.hour_start = a.hour_start + to_hours(lag_hours) AND a.country <> b.country
GROUP BY ALL HAVING count(*) >= 24
