WITH made AS (
    SELECT variable, previous_category, latest_category, count(*) AS m FROM traced WHERE rn1 > 1 GROUP BY ALL
),
started AS (SELECT variable, previous_category, sum(m) AS n FROM made GROUP BY ALL),
choices AS (
    SELECT variable, count(DISTINCT category) AS k
    FROM frequencies JOIN weeks USING (table_version) JOIN always_watched USING (variable) GROUP BY ALL
)
SELECT id AS customer_id, (count(*) FILTER (previous_category <> latest_category))::INT AS changed_count,
       sum(-ln((coalesce(m, 0) + 1) / (coalesce(n, 0) + k))) AS surprise
FROM traced
JOIN choices USING (variable)
LEFT JOIN made USING (variable, previous_category, latest_category)
LEFT JOIN started USING (variable, previous_category)
WHERE rn1 = 1 GROUP BY id
