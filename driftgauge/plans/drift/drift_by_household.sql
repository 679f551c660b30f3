WITH tallies AS (
    SELECT table_version = latest_version AS on_latest, household, variable,
           coalesce(value, '(null)') AS category, count(*) AS n
    FROM cells JOIN newest_monitored USING (variable)
    WHERE table_version IN (latest_version, previous_version) AND household IS NOT NULL AND starts_with(variable, 'hh_')
    GROUP BY ALL
),
votes AS (
    FROM tallies QUALIFY row_number() OVER (PARTITION BY on_latest, household, variable ORDER BY n DESC, category) = 1
),
counted AS (
    SELECT variable, category, count(*) FILTER (on_latest) AS households_latest,
           count(*) FILTER (NOT on_latest) AS households_previous
    FROM votes GROUP BY ALL
)
SELECT *, round(households_latest / nullif(sum(households_latest) OVER w, 0) * 100, 4) AS pct_latest,
       round(households_previous / nullif(sum(households_previous) OVER w, 0) * 100, 4) AS pct_previous,
       round(pct_latest - pct_previous, 4) AS pct_diff, coalesce(abs(pct_diff) > 5, false) AS flagged
FROM counted WINDOW w AS (PARTITION BY variable)
