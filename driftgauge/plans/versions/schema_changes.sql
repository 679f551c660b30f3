WITH steps AS (
    SELECT table_version, lag(table_version) OVER (ORDER BY table_version) AS previous_version
    FROM table_commits QUALIFY previous_version IS NOT NULL
),
types AS (
    SELECT table_version, previous_version, variable, o.declared_type AS old_type, n.declared_type AS new_type
    FROM (SELECT s.*, variable, declared_type FROM steps s JOIN listed l ON l.table_version = previous_version) o
    FULL JOIN (FROM steps JOIN listed USING (table_version)) n USING (table_version, previous_version, variable)
),
filled AS (SELECT table_version, variable, count(value) AS n FROM cells GROUP BY ALL)
SELECT t.table_version, previous_version, t.variable AS feature_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type,
       if(old_type IS NULL, NULL, coalesce(b.n, 0)) AS filled_before,
       if(new_type IS NULL, NULL, coalesce(a.n, 0)) AS filled_after
FROM types t
LEFT JOIN filled b ON b.table_version = t.previous_version AND b.variable = t.variable
LEFT JOIN filled a ON a.table_version = t.table_version AND a.variable = t.variable
WHERE old_type IS DISTINCT FROM new_type
