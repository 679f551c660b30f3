WITH points AS (
    SELECT variable, category, exact_pct AS y, (week - min(week) OVER ()) / 7 AS x,
           week_no = max(week_no) OVER () AS is_newest
    FROM share_series WHERE (SELECT count(*) FROM filled_weeks) >= 4
),
lines AS (
    SELECT variable, category, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM points WHERE NOT is_newest GROUP BY ALL
)
SELECT variable, category, round(b, 8) AS slope,
       round(sqrt(sum((y - a - b * x) ** 2) FILTER (NOT is_newest) / (count(*) - 3)), 8) AS noise,
       round(a + b * max(x), 8) AS pct_expected, round(arg_max(y, x), 8) AS pct_latest,
       abs(pct_latest - pct_expected) > greatest(3 * noise, 1) AS outlier
FROM points JOIN lines USING (variable, category)
GROUP BY variable, category, a, b
