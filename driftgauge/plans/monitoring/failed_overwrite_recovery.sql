SELECT if(rn1 = 2, 'failed', 'retried') AS stage, 'drift_summary' AS output_table, variable,
       latest_version, previous_version, count(*) AS stored_rows, sum(freq_latest)::BIGINT AS counted
FROM published_drift WHERE rn1 <= 2 AND rn2 = rn1 + 1
GROUP BY rn1, variable, latest_version, previous_version
UNION ALL
SELECT if(rn1 = 2, 'failed', 'retried'), 'crosstab', variable,
       latest_version, previous_version, count(*), sum(count)::BIGINT
FROM published_crosstab WHERE rn1 <= 2
GROUP BY rn1, variable, latest_version, previous_version
