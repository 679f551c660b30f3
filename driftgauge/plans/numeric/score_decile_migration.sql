WITH scores AS (
    SELECT variable, p.x AS previous, l.x AS latest, count(*) OVER (PARTITION BY variable) AS n
    FROM numbers p JOIN numbers l USING (id, variable)
    JOIN newest ON p.table_version = previous_version AND l.table_version = latest_version
    WHERE p.id_rows = 1 AND l.id_rows = 1 AND p.x IS NOT NULL AND l.x IS NOT NULL
),
deciles AS (
    SELECT variable,
           (1 + 10 * (rank() OVER (PARTITION BY variable ORDER BY previous) - 1) // n)::INT AS previous_decile,
           (1 + 10 * (rank() OVER (PARTITION BY variable ORDER BY latest) - 1) // n)::INT AS latest_decile
    FROM scores
)
SELECT *, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY variable, previous_decile) * 100 AS pct_of_previous
FROM deciles GROUP BY variable, previous_decile, latest_decile
