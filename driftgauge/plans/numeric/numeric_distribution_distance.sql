WITH steps AS (
    SELECT latest_week, variable, x, count(*) FILTER (table_version = latest_version) AS l,
           count(*) FILTER (table_version = previous_version) AS p
    FROM numbers JOIN neighbours ON table_version IN (latest_version, previous_version)
    WHERE x IS NOT NULL GROUP BY ALL
),
curves AS (
    SELECT *, lead(x) OVER upto - x AS width,
           abs(sum(l) OVER upto / sum(l) OVER whole - sum(p) OVER upto / sum(p) OVER whole) AS gap
    FROM steps WINDOW whole AS (PARTITION BY latest_week, variable), upto AS (whole ORDER BY x)
)
SELECT latest_week, variable, sum(l)::BIGINT AS n_latest, sum(p)::BIGINT AS n_previous, max(gap) AS ks_distance,
       coalesce(sum(gap * width), 0) AS wasserstein_distance
FROM curves GROUP BY latest_week, variable HAVING n_latest > 0 AND n_previous > 0
