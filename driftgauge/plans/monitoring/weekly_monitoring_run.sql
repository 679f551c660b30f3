SELECT unnest(['drift_summary', 'drift_history']) AS output_table, variable, latest_version, previous_version,
       count(*) AS stored_rows, sum(freq_latest)::BIGINT AS counted,
       count(*) FILTER (drift_flag = 'Significant Change') AS changed
FROM published_drift WHERE rn1 = 1 AND rn2 = 2
GROUP BY variable, latest_version, previous_version
UNION ALL
SELECT 'crosstab', variable, latest_version, previous_version,
       count(*), sum(count)::BIGINT, sum(if(transition_type = 'moved', count, 0))::BIGINT
FROM published_crosstab WHERE rn1 = 1
GROUP BY variable, latest_version, previous_version
