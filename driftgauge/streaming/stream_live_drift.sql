WITH variables AS (
    SELECT unnest(['ind_loyalty_tier', 'ind_channel', 'ind_engagement', 'ind_payment_method']) AS variable
),
at_start AS (
    SELECT id, variable, value FROM cells JOIN variables USING (variable) JOIN weeks USING (table_version)
    WHERE rn = 1 AND id_rows = 1
),
pending AS (
    SELECT customer_id AS id, change_kind, feature_name AS variable, new_value AS value,
           row_number() OVER (ORDER BY event_ts, update_id) AS step
    FROM updates JOIN weeks ON rn = 1 AND event_ts > commit_ts WHERE customer_id IS NOT NULL
),
writes AS (
    SELECT *, 0 AS step FROM at_start
    UNION ALL
    SELECT id, variable, value, step FROM pending JOIN variables USING (variable) WHERE change_kind = 'set'
),
lasting AS (
    FROM writes w WHERE NOT EXISTS (FROM pending d WHERE change_kind = 'delete' AND d.id = w.id AND d.step > w.step)
    QUALIFY step = max(step) OVER (PARTITION BY id, variable)
),
at_end AS (FROM (SELECT DISTINCT id FROM lasting) JOIN variables ON true LEFT JOIN lasting USING (id, variable)),
counted AS (
    SELECT variable, coalesce(value, '(null)') AS category, count(*) FILTER (NOT is_now) AS freq_start,
           count(*) FILTER (is_now) AS freq_now
    FROM (SELECT variable, value, false AS is_now FROM at_start UNION ALL SELECT variable, value, true FROM at_end)
    GROUP BY ALL
)
SELECT *, round(freq_start / nullif(sum(freq_start) OVER w, 0) * 100, 4) AS pct_start,
       round(freq_now / nullif(sum(freq_now) OVER w, 0) * 100, 4) AS pct_now,
       round(pct_now - pct_start, 4) AS pct_diff, coalesce(abs(pct_diff) > 5, false) AS flagged
FROM counted WINDOW w AS (PARTITION BY variable)
