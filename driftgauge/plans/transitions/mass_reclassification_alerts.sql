WITH moves AS (
    SELECT variable, previous_category AS from_category, latest_category AS to_category,
           count(*) FILTER (rn1 = 1) AS customers, count(*) FILTER (rn1 > 1) AS earlier
    FROM traced GROUP BY ALL
)
SELECT * EXCLUDE (earlier), round(customers / nullif(sum(customers) OVER w, 0) * 100, 4) AS pct_now,
       coalesce(round(earlier / nullif(sum(earlier) OVER w, 0) * 100, 4), 0) AS pct_usual,
       round(pct_now - pct_usual, 4) AS excess
FROM moves WINDOW w AS (PARTITION BY variable, from_category)
QUALIFY from_category <> to_category AND customers >= 10 AND excess > 5
