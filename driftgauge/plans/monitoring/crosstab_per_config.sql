WITH chosen AS (
    SELECT config_id, id_column, latest_version, previous_version, c.variable
    FROM monitor_configs
    JOIN week_pairs USING (rn1, rn2)
    JOIN shared_columns ids USING (latest_version, previous_version)
    JOIN cardinalities c USING (latest_version, previous_version)
    WHERE ids.variable = id_column AND c.variable <> id_column
      AND larger >= min_cardinality AND larger < max_cardinality
),
keyed AS (
    SELECT v.table_version, k.variable AS id_column, k.value AS match_key, v.variable, v.value
    FROM cells v JOIN cells k USING (row_no)
    WHERE k.variable IN (SELECT id_column FROM chosen)
),
counted AS (
    SELECT config_id, variable, p.value AS previous_value, l.value AS latest_value, count(*) AS count
    FROM (FROM chosen JOIN keyed USING (id_column, variable) WHERE table_version = previous_version) p
    FULL JOIN (FROM chosen JOIN keyed USING (id_column, variable) WHERE table_version = latest_version) l
        USING (config_id, variable, match_key)
    GROUP BY ALL
)
SELECT counted.*, latest_version, previous_version, latest_week, previous_week,
       round(count / sum(count) OVER (PARTITION BY config_id, variable, previous_value) * 100, 2) AS pct_of_previous,
       CASE WHEN coalesce(previous_value, latest_value) IS NULL THEN 'both_null'
            WHEN previous_value IS NULL THEN 'new_in_latest'
            WHEN latest_value IS NULL THEN 'missing_in_latest'
            WHEN previous_value = latest_value THEN 'stayed'
            ELSE 'moved' END AS transition_type,
       round(count / sum(count) OVER (PARTITION BY config_id, variable, latest_value) * 100, 2) AS pct_of_latest
FROM counted JOIN monitor_configs USING (config_id) JOIN week_pairs USING (rn1, rn2)
