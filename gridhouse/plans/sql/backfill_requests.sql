SELECT feed, lower(country_code) AS country_key, DATE '2024-04-03' - back::INT AS logical_date
FROM requested, range(8) AS _(back)
WHERE (back > 0) = (day_offset > 0)
EXCEPT
SELECT source, lower(country_code), import_date FROM landed
