WITH gaps AS (
    SELECT *, (epoch_us(received_ts) - lag(epoch_us(received_ts)) OVER w) / 3600e6 AS gap_hours
    FROM updates WINDOW w AS (PARTITION BY source_system ORDER BY received_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (gap_hours > 6) OVER (PARTITION BY source_system ORDER BY received_ts) AS period FROM gaps
)
SELECT source_system, min(received_ts) AS first_received, max(received_ts) AS last_received, count(*) AS updates,
       count(*) FILTER (is_late) AS late_updates, max(gap_hours) FILTER (gap_hours > 6) AS silence_hours
FROM numbered GROUP BY source_system, period
