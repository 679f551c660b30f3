WITH presence AS (
    SELECT variable AS feature_name,
           bool_or(table_version = (SELECT max(table_version) FROM table_commits)) AS in_current,
           bool_or(table_version = latest_version) AS in_latest,
           bool_or(table_version = previous_version) AS in_previous
    FROM listed, newest GROUP BY variable
)
SELECT *,
       CASE WHEN NOT in_current THEN 'not_current'
            WHEN feature_name IN ('customer_id', 'household_id') THEN 'excluded_name'
            WHEN NOT regexp_matches(feature_name, '^(hh|ind)_') THEN 'no_prefix'
            WHEN regexp_matches(feature_name, '_(value|scr)$') THEN 'excluded_suffix'
            WHEN NOT (in_latest AND in_previous) THEN 'skipped'
            ELSE 'monitored' END AS status,
       in_latest AND in_previous AND feature_name <> 'customer_id' AS crosstab_candidate
FROM presence WHERE in_current OR in_latest OR in_previous
