WITH attendance AS (
    SELECT list(DISTINCT rn) AS present, max(rn) AS first_rn, min(rn) AS last_rn
    FROM feature_snapshots JOIN weeks USING (table_version) WHERE customer_id IS NOT NULL GROUP BY customer_id
),
states AS (
    SELECT week, list_contains(present, rn) AS here, list_contains(present, rn + 1) AS here_before,
           first_rn > rn AS seen_earlier, last_rn < rn AS seen_later
    FROM weeks LEFT JOIN attendance ON true
)
SELECT week, count(*) FILTER (here) AS customers, count(*) FILTER (here AND here_before) AS retained,
       count(*) FILTER (here AND NOT seen_earlier) AS first_seen,
       count(*) FILTER (here AND seen_earlier AND NOT here_before) AS returned,
       count(*) FILTER (here_before AND NOT here) AS lost,
       count(*) FILTER (here_before AND NOT here AND NOT seen_later) AS lost_for_good
FROM states GROUP BY week
