WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([strftime(ts, '%Y-%m'), year(ts) || '-Q' || quarter(ts), strftime(ts, '%Y'),
                   'all']) AS period
    FROM load_readings WHERE ts::DATE BETWEEN '2016-01-01' AND '2024-12-31'
)
SELECT country_code, grain, period, count(*) AS readings, count(DISTINCT ts::DATE) AS days_covered,
       min(actual_load) AS min_load, avg(actual_load) AS mean_load, max(actual_load) AS max_load
FROM periods GROUP BY ALL
