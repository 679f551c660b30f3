WITH presence AS (
    SELECT customer_id AS id, count(*) FILTER (NOT on_latest) AS was, count(*) FILTER (on_latest) AS now
    FROM newest_rows GROUP BY ALL
),
changes AS (SELECT id, variable, true AS moved FROM traced WHERE rn1 = 1 AND previous_category <> latest_category),
classified AS (
    SELECT variable, coalesce(value, '(null)') AS category, table_version = latest_version AS on_latest,
           was, now, moved, id IS NULL OR was > 1 OR now > 1 AS untraceable
    FROM cells JOIN newest_monitored USING (variable)
    LEFT JOIN presence USING (id) LEFT JOIN changes USING (id, variable)
    WHERE table_version IN (latest_version, previous_version)
)
SELECT variable, category, count(*) FILTER (NOT on_latest) AS freq_previous, count(*) FILTER (on_latest) AS freq_latest,
       count(*) FILTER (was = 0 AND now = 1) AS arrived, count(*) FILTER (was = 1 AND now = 0) AS departed,
       count(*) FILTER (moved AND on_latest) AS moved_in, count(*) FILTER (moved AND NOT on_latest) AS moved_out,
       sum(if(untraceable, if(on_latest, 1, -1), 0))::BIGINT AS untraced_diff
FROM classified GROUP BY ALL
