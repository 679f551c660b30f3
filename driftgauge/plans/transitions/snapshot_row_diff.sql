WITH presence AS (
    SELECT customer_id, count(*) FILTER (NOT on_latest) AS rows_previous, count(*) FILTER (on_latest) AS rows_latest
    FROM newest_rows WHERE customer_id IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT id AS customer_id, count(*)::INT AS changed_count,
           string_agg(variable, ',' ORDER BY variable) AS changed_variables
    FROM traced WHERE rn1 = 1 AND previous_value IS DISTINCT FROM latest_value GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN rows_previous = 0 THEN 'added' WHEN rows_latest = 0 THEN 'removed'
            WHEN rows_previous > 1 OR rows_latest > 1 THEN 'ambiguous' WHEN changed_count > 0 THEN 'changed'
       END AS status,
       rows_previous, rows_latest, changed_count, changed_variables
FROM presence LEFT JOIN changes USING (customer_id) WHERE status IS NOT NULL
