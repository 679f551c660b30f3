WITH changes AS (
    SELECT id, variable, count(*) OVER (PARTITION BY variable) AS n
    FROM traced WHERE rn1 = 1 AND previous_value IS DISTINCT FROM latest_value
)
SELECT a.variable AS variable_a, b.variable AS variable_b, a.n AS changed_a, b.n AS changed_b,
       count(*) AS changed_both, count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT id) FROM traced WHERE rn1 = 1) / (a.n * b.n) AS lift
FROM changes a JOIN changes b ON a.id = b.id AND a.variable < b.variable
GROUP BY a.variable, b.variable, a.n, b.n
