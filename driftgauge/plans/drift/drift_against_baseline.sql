WITH steps AS (
    SELECT *, first(pct) OVER w AS pct_baseline, first(exact_pct) OVER w > 0 AS in_baseline,
           abs(round(pct - lag(pct) OVER w, 4)) AS step
    FROM share_series WINDOW w AS (PARTITION BY variable, category ORDER BY week)
),
running AS (SELECT *, max(step) OVER (PARTITION BY variable, category ORDER BY week) AS max_step FROM steps)
SELECT week, variable, category, pct_baseline, pct AS pct_week, round(pct - pct_baseline, 4) AS pct_diff,
       max_step, abs(pct_diff) > 5 AND max_step <= 5 AS creeping
FROM running WHERE week_no > 1 AND (in_baseline OR exact_pct > 0)
