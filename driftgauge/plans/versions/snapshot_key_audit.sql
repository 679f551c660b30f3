WITH per_id AS (
    SELECT table_version, customer_id, sum(copies)::BIGINT AS n, count(*) AS variants
    FROM (SELECT *, count(*) AS copies FROM feature_snapshots WHERE customer_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT table_version, total AS total_rows, total - lag(total) OVER (ORDER BY table_version) AS row_change,
       total - coalesce(sum(n), 0)::BIGINT AS null_id_rows, count(customer_id) AS customers,
       count(*) FILTER (n > 1) AS repeated_ids, count(*) FILTER (variants > 1) AS conflicting_ids,
       coalesce(max(n), 0) AS max_rows_per_id, total > 0 AND null_id_rows = 0 AND repeated_ids = 0 AS is_clean
FROM sizes LEFT JOIN per_id USING (table_version)
GROUP BY table_version, total
