WITH shifts AS (
    SELECT variable, max(abs(pct_diff)) AS max_shift, count(*) FILTER (abs(pct_diff) > 5) AS flagged_categories
    FROM newest_monitored LEFT JOIN drift USING (latest_version, previous_version, variable) GROUP BY ALL
)
SELECT variable, max_shift, flagged_categories,
       sum(if(transition_type = 'stayed', count, 0))::BIGINT AS stayed,
       sum(if(transition_type = 'moved', count, 0))::BIGINT AS moved,
       sum(if(transition_type = 'new_in_latest', count, 0))::BIGINT AS new_in_latest,
       sum(if(transition_type = 'missing_in_latest', count, 0))::BIGINT AS missing_in_latest,
       sum(if(transition_type = 'both_null', count, 0))::BIGINT AS both_null,
       flagged_categories = 0 AND moved * 20 > coalesce(sum(count), 0) AS masked_movement
FROM shifts LEFT JOIN (FROM transitions WHERE rn1 = 1) USING (variable)
GROUP BY variable, max_shift, flagged_categories
