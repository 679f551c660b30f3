WITH observed AS (
    SELECT id, variable, value, week, rn,
           rn - row_number() OVER (PARTITION BY id, variable, value ORDER BY rn) AS run
    FROM cells JOIN weeks USING (table_version) JOIN always_watched USING (variable) WHERE id_rows = 1
),
runs AS (
    SELECT id, variable, value, min(week) AS valid_from, min(rn) AS last_rn, count(*)::INT AS weeks_held
    FROM observed GROUP BY id, variable, value, run
)
SELECT id AS customer_id, variable, valid_from, week AS valid_to, value AS feature_value, weeks_held
FROM runs LEFT JOIN weeks ON rn = last_rn - 1
