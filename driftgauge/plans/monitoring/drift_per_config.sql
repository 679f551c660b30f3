WITH counted AS (
    SELECT config_id, drift_threshold, variable, category,
           latest_version, previous_version, latest_week, previous_week,
           sum(if(table_version = latest_version, freq, 0))::BIGINT AS freq_latest,
           sum(if(table_version = previous_version, freq, 0))::BIGINT AS freq_previous
    FROM monitor_configs
    JOIN week_pairs USING (rn1, rn2)
    JOIN shared_columns USING (latest_version, previous_version)
    JOIN current_columns USING (variable)
    JOIN frequencies USING (variable)
    WHERE table_version IN (latest_version, previous_version)
      AND len(list_filter(prefixes, lambda p: starts_with(variable, p))) > 0
      AND len(list_filter(exclude_suffixes, lambda s: ends_with(variable, s))) = 0
      AND NOT list_contains(exclude_columns, variable)
    GROUP BY ALL
)
SELECT config_id, category, freq_latest, freq_previous,
       round(freq_latest / nullif(l.total, 0) * 100, 4) AS pct_latest,
       round(freq_previous / nullif(p.total, 0) * 100, 4) AS pct_previous,
       freq_latest - freq_previous AS freq_diff, round(pct_latest - pct_previous, 4) AS pct_diff,
       if(abs(pct_diff) > drift_threshold, 'Significant Change', 'No Significant Change') AS drift_flag,
       variable, latest_version, previous_version, latest_week, previous_week
FROM counted
JOIN sizes l ON l.table_version = latest_version
JOIN sizes p ON p.table_version = previous_version
