WITH stages (stage, first_kept) AS (
    VALUES (1, DATE '0001-01-01'), (2, DATE '2024-03-18'), (3, DATE '2024-03-20'),
           (4, DATE '2024-03-20')
)
SELECT stage, facts.relation, count(kept.relation) AS row_count, min(ts)::DATE AS first_day
FROM stages CROSS JOIN facts
LEFT JOIN fact_times AS kept ON kept.relation = facts.relation AND coalesce(ts >= first_kept, true)
GROUP BY ALL
