WITH local_days AS (
    SELECT country, country_code, timezone(time_zone, timezone('UTC', ts))::DATE AS local_day,
           sum(actual_load) AS total, count(*) AS readings
    FROM load_readings JOIN countries ON country = country_code[:2] GROUP BY ALL
),
days AS (
    SELECT *, EXISTS (
        FROM holiday_lines WHERE starts_with(line_text, country || ',' || local_day || ',')
    ) AS is_holiday
    FROM local_days
)
SELECT h.country_code, h.local_day AS holiday_date, h.total / h.readings AS holiday_load,
       sum(u.total) / sum(u.readings) AS usual_load,
       holiday_load / nullif(usual_load, 0) AS load_ratio
FROM days AS h
LEFT JOIN days AS u ON u.country_code = h.country_code AND NOT u.is_holiday
                   AND abs(u.local_day - h.local_day) IN (7, 14)
WHERE h.is_holiday
GROUP BY h.country_code, h.local_day, h.total, h.readings
