WITH moves AS (
    SELECT latest_week, variable, previous_value AS old_value, latest_value AS new_value, count(*) AS customers
    FROM traced WHERE previous_value IS NOT NULL AND latest_value IS NOT NULL GROUP BY ALL
),
mappings AS (
    FROM moves
    QUALIFY old_value <> new_value AND customers >= 10
        AND customers * 10 >= 9 * sum(customers) OVER (PARTITION BY latest_week, variable, old_value)
        AND customers * 10 >= 9 * sum(customers) OVER (PARTITION BY latest_week, variable, new_value)
)
SELECT *,
       CASE WHEN EXISTS (FROM mappings r WHERE r.latest_week = m.latest_week AND r.variable = m.variable
                           AND r.old_value = m.new_value AND r.new_value = m.old_value) THEN 'swapped'
            WHEN NOT EXISTS (FROM moves o WHERE o.latest_week = m.latest_week AND o.variable = m.variable
                               AND o.new_value = m.old_value) THEN 'renamed'
            ELSE 'remapped' END AS kind
FROM mappings m
