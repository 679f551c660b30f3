WITH steps AS (
    SELECT *, lag(pct) OVER (PARTITION BY variable, category ORDER BY week) AS earlier,
           abs(round(pct - earlier, 4)) AS step
    FROM share_series
),
runs AS (
    SELECT *, count(*) FILTER (step <= 5) OVER (PARTITION BY variable, category ORDER BY week) AS calm_weeks FROM steps
)
SELECT variable, category, min(week) AS first_week, max(week) AS last_week, count(*) AS flagged_weeks,
       arg_min(earlier, week) AS pct_before, arg_max(pct, week) AS pct_after, max(step) AS peak_step,
       abs(round(pct_after - pct_before, 4)) <= 5 AS reverted,
       last_week = (SELECT max(week) FROM filled_weeks) AS ongoing
FROM runs WHERE step > 5
GROUP BY variable, category, calm_weeks
