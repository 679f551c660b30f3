SELECT customer_id, rows_previous, rows_latest, pairs, pairs / sum(pairs) OVER () * 100 AS pct_of_pairs
FROM (
    SELECT id AS customer_id, coalesce(max(rows_previous), 0) AS rows_previous,
           coalesce(max(rows_latest), 0) AS rows_latest, count(*) AS pairs
    FROM matched WHERE rn1 = 1 AND variable = 'customer_id' GROUP BY id
)
QUALIFY customer_id IS NOT NULL AND pairs > 1
