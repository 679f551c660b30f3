SELECT variable, threshold, count(DISTINCT latest_week) AS pairs_compared,
       count(DISTINCT latest_week) FILTER (abs(pct_diff) > threshold) AS pairs_flagged,
       count(*) FILTER (abs(pct_diff) > threshold) AS alerts
FROM (SELECT *, unnest([1, 2, 3, 5, 10]) AS threshold FROM filled_drift)
GROUP BY ALL
