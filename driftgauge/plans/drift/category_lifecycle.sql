WITH sightings AS (
    SELECT variable, value AS category, week, rn, count(*) AS n
    FROM cells JOIN weeks USING (table_version) JOIN always_watched USING (variable)
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT variable, category, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks_seen,
       max(n) AS peak_rows, max(if(rn = 1, n, 0)) AS latest_rows,
       CASE WHEN min(rn) > 1 THEN 'vanished' WHEN max(rn) = 1 THEN 'new'
            WHEN count(*) < max(rn) - min(rn) + 1 THEN 'intermittent' ELSE 'steady' END AS status
FROM sightings GROUP BY variable, category
