WITH chosen AS (
    SELECT table_version = latest_version AS on_latest, row_no, variable, coalesce(value, '(null)') AS category
    FROM cells JOIN newest_categorical USING (variable) WHERE table_version IN (latest_version, previous_version)
),
joint AS (
    SELECT a.on_latest, a.variable AS variable_a, b.variable AS variable_b, a.category AS x, b.category AS y,
           count(*) AS n
    FROM chosen a JOIN chosen b ON a.row_no = b.row_no AND a.variable < b.variable GROUP BY ALL
),
expectations AS (
    SELECT *, sum(n) OVER (PARTITION BY on_latest, variable_a, variable_b) AS total,
           sum(n) OVER (PARTITION BY on_latest, variable_a, variable_b, x)
           * sum(n) OVER (PARTITION BY on_latest, variable_a, variable_b, y) / total AS expected
    FROM joint
),
-- An empty cell adds its expected count to chi-square.
strengths AS (
    SELECT on_latest, variable_a, variable_b,
           sqrt(greatest(sum((n - expected) ** 2 / expected) + sum(n) - sum(expected), 0) / sum(n)
                / nullif(least(count(DISTINCT x), count(DISTINCT y)) - 1, 0)) AS v
    FROM expectations GROUP BY ALL
),
shifts AS (
    SELECT variable_a, variable_b, sum(gap) / 2 AS shift
    FROM (
        SELECT variable_a, variable_b, abs(sum(if(on_latest, n, -n) / total)) AS gap
        FROM expectations GROUP BY variable_a, variable_b, x, y
    )
    GROUP BY ALL
)
SELECT variable_a, variable_b, round(max(v) FILTER (NOT on_latest), 6) AS v_previous,
       round(max(v) FILTER (on_latest), 6) AS v_latest, if(count(*) = 2, round(max(shift), 6), NULL) AS joint_shift
FROM strengths JOIN shifts USING (variable_a, variable_b) GROUP BY ALL
