WITH stored_types AS (SELECT column_name AS variable, column_type FROM (DESCRIBE feature_snapshots)),
counted AS (
    SELECT week, week_no, variable, total AS total_rows, count(*) - count(value) AS null_rows,
           count(*) FILTER (CASE column_type WHEN 'DOUBLE' THEN value IN ('NaN', '-nan')
                                             WHEN 'VARCHAR[]' THEN value = '[]'
                                             ELSE lower(trim(value, ' ')) IN ('', '(null)', 'n/a') END
           ) AS placeholder_rows
    FROM cells JOIN filled_weeks USING (table_version) JOIN listed USING (table_version, variable)
    JOIN stored_types USING (variable)
    GROUP BY ALL
),
shares AS (SELECT *, round((null_rows + placeholder_rows) / total_rows * 100, 4) AS pct_missing FROM counted)
SELECT s.* EXCLUDE (week_no), round(s.pct_missing - older.pct_missing, 4) AS pct_change,
       coalesce(abs(pct_change) > 5, false) AS flagged
FROM shares s LEFT JOIN shares older ON older.week_no = s.week_no - 1 AND older.variable = s.variable
