WITH due_hours (job, period, due_hour) AS (
    SELECT job, 6, unnest([6, 12, 18, 24]) FROM (VALUES ('actual_load'), ('generation')) AS _(job)
    UNION ALL
    SELECT 'forecasts', 24, 30
),
runs AS (
    SELECT installation_id, job, started_at,
           (started_at - to_hours(due_hour))::DATE AS logical_date, due_hour
    FROM scheduled_runs JOIN run_installations USING (run_id) JOIN due_hours USING (job)
    WHERE hour(started_at - to_hours(due_hour)) < period
),
owed AS (
    SELECT installation_id,
           unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE
               AS logical_date
    FROM runs GROUP BY installation_id
)
SELECT installation_id, job, logical_date + to_hours(due_hour) AS due_at, logical_date,
       if(count(started_at) = 0, 'skipped', 'repeated') AS status, count(started_at) AS run_count,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM owed CROSS JOIN due_hours LEFT JOIN runs USING (installation_id, job, logical_date, due_hour)
GROUP BY installation_id, job, logical_date, due_hour
HAVING run_count <> 1
