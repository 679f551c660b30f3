SELECT week, table_version, commits, rn::INT AS rn,
       (week - lag(week) OVER (ORDER BY week))::INT AS days_since_previous, total AS total_rows
FROM weeks JOIN sizes USING (table_version)
