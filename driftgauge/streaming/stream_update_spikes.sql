WITH hours AS (
    SELECT feature_name, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour_start, count(*) AS updates,
           count(*) - count(new_value) AS cleared
    FROM updates WHERE change_kind = 'set' AND feature_name IS NOT NULL AND event_ts IS NOT NULL AND NOT is_late
    GROUP BY ALL
)
SELECT h.*, coalesce(sum(e.updates), 0)::BIGINT AS day_before,
       h.updates >= 10 AND h.updates > 5 * day_before / 24 AS spike
FROM hours h
LEFT JOIN hours e ON e.feature_name = h.feature_name AND epoch(h.hour_start) - epoch(e.hour_start) BETWEEN 1 AND 86400
GROUP BY h.feature_name, h.hour_start, h.updates, h.cleared
