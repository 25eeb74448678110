WITH fields AS (
    SELECT [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS field
    FROM holiday_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){3}')
)
SELECT field[1] AS country, try_cast(field[2] AS DATE) AS holiday_date, field[3] AS holiday_name
FROM fields
WHERE country IS NOT NULL AND holiday_date::VARCHAR = field[2] AND len(field[2]) = 10
