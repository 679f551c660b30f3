WITH steps AS (
    SELECT table_version AS latest_version, lag(table_version) OVER (ORDER BY table_version) AS previous_version,
           commit_op, job_name
    FROM table_commits
)
SELECT latest_version AS table_version, previous_version, variable, commit_op, job_name,
       max(abs(pct_diff)) AS max_shift,
       first(category ORDER BY abs(pct_diff) DESC, category) FILTER (pct_diff IS NOT NULL) AS top_category,
       count(*) FILTER (abs(pct_diff) > 5) AS flagged_categories
FROM steps
JOIN monitored USING (latest_version, previous_version)
LEFT JOIN drift USING (latest_version, previous_version, variable)
GROUP BY ALL
