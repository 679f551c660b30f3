WITH resolved AS (
    SELECT c.*, l.table_version AS latest_version, p.table_version AS previous_version,
           l.rn IS NOT NULL AND p.rn IS NOT NULL AS found
    FROM monitor_configs c LEFT JOIN weeks l ON l.rn = rn1 LEFT JOIN weeks p ON p.rn = rn2
),
wanted AS (
    SELECT config_id, variable FROM monitor_configs, current_columns
    WHERE len(list_filter(prefixes, lambda p: starts_with(variable, p))) > 0
      AND len(list_filter(exclude_suffixes, lambda s: ends_with(variable, s))) = 0
      AND NOT list_contains(exclude_columns, variable)
),
tested AS (
    SELECT config_id, latest_version, previous_version, found,
           count(*) FILTER (variable IN (SELECT w.variable FROM wanted w WHERE w.config_id = r.config_id)) AS usable,
           count(*) FILTER (variable <> id_column AND larger >= min_cardinality AND larger < max_cardinality)
               AS fitting,
           count(*) FILTER (variable = id_column) > 0 AS has_id
    FROM resolved r LEFT JOIN cardinalities USING (latest_version, previous_version)
    GROUP BY ALL
)
SELECT config_id, latest_version, previous_version,
       if(found, usable, NULL) AS drift_columns,
       if(found, (SELECT count(*) FROM wanted w WHERE w.config_id = t.config_id) - usable, NULL) AS skipped_columns,
       CASE WHEN NOT found THEN 'no_snapshot' WHEN usable = 0 THEN 'no_columns' ELSE 'ok' END AS drift_status,
       if(found, fitting, NULL) AS categorical_columns,
       CASE WHEN NOT found THEN 'no_snapshot' WHEN NOT has_id THEN 'no_id_column'
            WHEN fitting = 0 THEN 'no_categorical' ELSE 'ok' END AS crosstab_status
FROM tested t
