WITH totals AS (
    SELECT latest_week, variable, count(*) AS customers,
           count(*) FILTER (previous_category <> latest_category) AS changed
    FROM traced GROUP BY ALL
),
by_chance AS (
    SELECT latest_week, variable, sum(p.n * l.n) AS agreements
    FROM (SELECT latest_week, variable, previous_category AS category, count(*) AS n FROM traced GROUP BY ALL) p
    JOIN (SELECT latest_week, variable, latest_category AS category, count(*) AS n FROM traced GROUP BY ALL) l
        USING (latest_week, variable, category)
    GROUP BY ALL
),
rates AS (
    SELECT totals.*, changed / customers AS change_rate, coalesce(agreements, 0) / customers / customers AS chance
    FROM totals LEFT JOIN by_chance USING (latest_week, variable)
)
SELECT * EXCLUDE (chance), round((1 - change_rate - chance) / nullif(1 - chance, 0), 8) AS kappa,
       changed = 0 AND coalesce(sum(changed) OVER older / sum(customers) OVER older > 0.05, false) AS frozen
FROM rates
WINDOW older AS (PARTITION BY variable ORDER BY latest_week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
