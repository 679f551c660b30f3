WITH profiles AS (
    SELECT week, rn, table_version, variable, count(x) AS finite_rows, count(id_rows) - count(x) AS other_rows,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value,
           stddev_samp(x) AS stddev_value
    FROM weeks JOIN number_columns ON true LEFT JOIN numbers USING (table_version, variable) GROUP BY ALL
)
SELECT p.* EXCLUDE (rn, table_version),
       CASE WHEN older.finite_rows > 0 THEN (
           SELECT count(*) FROM numbers n
           WHERE n.table_version = p.table_version AND n.variable = p.variable
             AND (x < older.min_value OR x > older.max_value)
       ) END AS outside_previous
FROM profiles p LEFT JOIN profiles older ON older.rn = p.rn + 1 AND older.variable = p.variable
