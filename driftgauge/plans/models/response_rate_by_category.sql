WITH versioned AS (
    SELECT customer_id AS id, week, responded,
           (SELECT max(table_version) FROM table_commits WHERE commit_ts <= contacted_at) AS table_version
    FROM contacts WHERE responded IS NOT NULL
),
counted AS (
    SELECT week, variable, coalesce(value, '(null)') AS category, count(*) AS contacts,
           count(*) FILTER (responded) AS responses
    FROM versioned JOIN cells USING (table_version, id)
    JOIN listed USING (table_version, variable) JOIN watched USING (variable)
    WHERE id_rows = 1 GROUP BY ALL
)
SELECT *, responses / contacts AS response_rate, sum(responses) OVER w / sum(contacts) OVER w AS earlier_rate
FROM counted
WINDOW w AS (PARTITION BY variable, category ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
