WITH ages AS (
    SELECT week, source_system, (epoch_us(commit_ts) - epoch_us(refreshed_at)) / 3600e6 AS age
    FROM feature_snapshots JOIN weeks USING (table_version)
),
ranked AS (
    SELECT *, count(*) FILTER (age >= 0) OVER (w ORDER BY age) AS upto, count(*) FILTER (age >= 0) OVER w AS n
    FROM ages WINDOW w AS (PARTITION BY week, source_system)
)
SELECT week, source_system, count(*) AS total_rows, count(*) - count(age) AS undated_rows,
       count(*) FILTER (age < 0) AS future_rows, count(*) FILTER (age > 168) AS stale_rows,
       min(age) FILTER (age >= 0 AND upto * 100 >= n * 50) AS median_age_hours,
       min(age) FILTER (age >= 0 AND upto * 100 >= n * 95) AS p95_age_hours
FROM ranked GROUP BY ALL
