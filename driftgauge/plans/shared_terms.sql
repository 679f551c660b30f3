-- Terms that the SQL definitions share, under the default settings.
WITH commits AS (
    SELECT *, make_timestamp(epoch_us(commit_ts))::DATE AS commit_day FROM table_commits
),
weeks AS (
    SELECT commit_day AS week, max(table_version) AS table_version, count(*) AS commits,
           arg_max(commit_ts, table_version) AS commit_ts,
           row_number() OVER (ORDER BY commit_day DESC) AS rn
    FROM commits WHERE isodow(commit_day) = 1 GROUP BY commit_day
),
sizes AS (
    SELECT c.table_version, count(s.table_version) AS total
    FROM table_commits c LEFT JOIN feature_snapshots s ON s.table_version = c.table_version
    GROUP BY ALL
),
filled_weeks AS (
    SELECT week, table_version, total, row_number() OVER (ORDER BY week) AS week_no
    FROM weeks JOIN sizes USING (table_version) WHERE total > 0
),
-- Any two weeks; then neighbouring ones; then the newest two.
week_pairs AS (
    SELECT l.rn AS rn1, p.rn AS rn2, l.table_version AS latest_version, p.table_version AS previous_version,
           l.week AS latest_week, p.week AS previous_week, l.commit_ts AS latest_ts, p.commit_ts AS previous_ts
    FROM weeks l, weeks p
),
neighbours AS (SELECT * FROM week_pairs WHERE rn2 = rn1 + 1),
newest AS (SELECT * FROM neighbours WHERE rn1 = 1),
newest_rows AS (
    SELECT rn = 1 AS on_latest, s.* FROM feature_snapshots s JOIN weeks USING (table_version) WHERE rn <= 2
),
listed AS (SELECT table_version, feature_name AS variable, declared_type FROM version_columns),
current_columns AS (
    SELECT variable, declared_type FROM listed
    WHERE table_version = (SELECT max(table_version) FROM table_commits)
),
watched AS (
    SELECT variable FROM current_columns
    WHERE regexp_matches(variable, '^(hh|ind)_') AND NOT regexp_matches(variable, '_(value|scr)$')
),
always_watched AS (
    SELECT variable FROM watched JOIN listed USING (variable) JOIN weeks USING (table_version)
    GROUP BY variable HAVING count(*) = (SELECT count(*) FROM weeks)
),
shared_columns AS (
    SELECT l.table_version AS latest_version, p.table_version AS previous_version, variable
    FROM listed l JOIN listed p USING (variable)
),
monitored AS (SELECT * FROM shared_columns JOIN watched USING (variable)),
newest_monitored AS (SELECT * FROM newest JOIN monitored USING (latest_version, previous_version)),
-- One row per snapshot row and column. id_rows counts the rows of that customer in that version.
cells AS (
    SELECT table_version, id, household, id_rows, row_no, variable, value
    FROM (
        SELECT table_version, customer_id AS id, household_id AS household, row_number() OVER () AS row_no,
               count(customer_id) OVER (PARTITION BY table_version, customer_id) AS id_rows,
               make_timestamp(epoch_us(refreshed_at))::VARCHAR AS refreshed_at,
               '[' || array_to_string([coalesce(tag, 'null') FOR tag IN interest_tags], ', ') || ']' AS interest_tags,
               replace(replace(COLUMNS('^.*_(?:value|scr)$')::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity') AS '\0',
               COLUMNS(
                   lambda name: name NOT SIMILAR TO 'table_version|refreshed_at|interest_tags|.*_(value|scr)'
               )::VARCHAR
        FROM feature_snapshots
    ) UNPIVOT INCLUDE NULLS (
        value FOR variable IN (COLUMNS(* EXCLUDE (table_version, id, household, id_rows, row_no)))
    )
),
frequencies AS (
    SELECT table_version, variable, coalesce(value, '(null)') AS category, count(*) AS freq
    FROM cells GROUP BY ALL
),
-- The drift of every shared column between any two versions.
any_drift AS (
    SELECT *, freq_latest - freq_previous AS freq_diff, round(pct_latest - pct_previous, 4) AS pct_diff
    FROM (
        SELECT latest_version, previous_version, variable, category,
               l.total AS total_latest, p.total AS total_previous,
               sum(if(f.table_version = latest_version, freq, 0))::BIGINT AS freq_latest,
               sum(if(f.table_version = previous_version, freq, 0))::BIGINT AS freq_previous,
               round(freq_latest / nullif(l.total, 0) * 100, 4) AS pct_latest,
               round(freq_previous / nullif(p.total, 0) * 100, 4) AS pct_previous
        FROM shared_columns
        JOIN frequencies f USING (variable)
        JOIN sizes l ON l.table_version = latest_version
        JOIN sizes p ON p.table_version = previous_version
        WHERE f.table_version IN (latest_version, previous_version)
        GROUP BY latest_version, previous_version, variable, category, l.total, p.total
    )
),
drift AS (FROM any_drift SEMI JOIN watched USING (variable)),
published_drift AS (
    SELECT rn1, rn2, category, freq_latest, freq_previous, pct_latest, pct_previous, freq_diff, pct_diff,
           if(abs(pct_diff) > 5, 'Significant Change', 'No Significant Change') AS drift_flag,
           variable, latest_version, previous_version, latest_week, previous_week
    FROM drift JOIN week_pairs USING (latest_version, previous_version)
),
filled_drift AS (
    SELECT l.week AS latest_week, d.*
    FROM filled_weeks l
    JOIN filled_weeks p ON p.week_no = l.week_no - 1
    JOIN drift d ON latest_version = l.table_version AND previous_version = p.table_version
),
-- Every category in every week that has rows.
share_series AS (
    SELECT variable, category, week, week_no, coalesce(freq, 0) / total * 100 AS exact_pct,
           round(exact_pct, 4) AS pct
    FROM (
        SELECT DISTINCT variable, category
        FROM frequencies JOIN filled_weeks USING (table_version)
        WHERE variable IN (
            SELECT variable FROM watched JOIN listed USING (variable) JOIN filled_weeks USING (table_version)
            GROUP BY variable HAVING count(*) = (SELECT count(*) FROM filled_weeks)
        )
    )
    JOIN filled_weeks ON true
    LEFT JOIN frequencies USING (table_version, variable, category)
),
distinct_values AS (
    SELECT table_version, variable, count(DISTINCT if(value = '-0.0', '0.0', value)) AS n
    FROM cells GROUP BY ALL
),
cardinalities AS (
    SELECT s.*, coalesce(l.n, 0) AS distinct_latest, coalesce(p.n, 0) AS distinct_previous,
           greatest(distinct_latest, distinct_previous) AS larger
    FROM shared_columns s
    LEFT JOIN distinct_values l ON l.table_version = latest_version AND l.variable = s.variable
    LEFT JOIN distinct_values p ON p.table_version = previous_version AND p.variable = s.variable
),
categorical AS (
    SELECT latest_version, previous_version, variable FROM cardinalities
    WHERE variable <> 'customer_id' AND larger BETWEEN 2 AND 19
),
newest_categorical AS (SELECT * FROM newest JOIN categorical USING (latest_version, previous_version)),
-- The cells of neighbouring weeks, matched on the customer.
matched AS (
    SELECT rn1, variable, id, p.id_rows AS rows_previous, l.id_rows AS rows_latest,
           p.value AS previous_value, l.value AS latest_value,
           coalesce(p.value, '(null)') AS previous_category, coalesce(l.value, '(null)') AS latest_category
    FROM (SELECT rn1, cells.* FROM cells JOIN neighbours ON table_version = previous_version) p
    FULL JOIN (SELECT rn1, cells.* FROM cells JOIN neighbours ON table_version = latest_version) l
        USING (rn1, variable, id)
),
-- Monitored cells of the customers with exactly one row in each of two neighbouring weeks.
traced AS (
    SELECT * FROM matched
    JOIN neighbours USING (rn1)
    JOIN monitored USING (latest_version, previous_version, variable)
    WHERE rows_previous = 1 AND rows_latest = 1
),
transitions AS (
    SELECT rn1, variable, previous_value, latest_value, count(*) AS count,
           CASE WHEN coalesce(previous_value, latest_value) IS NULL THEN 'both_null'
                WHEN previous_value IS NULL THEN 'new_in_latest'
                WHEN latest_value IS NULL THEN 'missing_in_latest'
                WHEN previous_value = latest_value THEN 'stayed'
                ELSE 'moved' END AS transition_type
    FROM matched GROUP BY ALL
),
published_crosstab AS (
    SELECT rn1, variable, previous_value, latest_value, count,
           latest_version, previous_version, latest_week, previous_week,
           round(count / sum(count) OVER (PARTITION BY rn1, variable, previous_value) * 100, 2) AS pct_of_previous,
           transition_type,
           round(count / sum(count) OVER (PARTITION BY rn1, variable, latest_value) * 100, 2) AS pct_of_latest
    FROM transitions
    JOIN neighbours USING (rn1)
    JOIN categorical USING (latest_version, previous_version, variable)
),
number_columns AS (
    SELECT unnest(['hh_property_value', 'hh_affluence_scr', 'ind_spend_value', 'ind_churn_scr']) AS variable
),
-- The raw values and scores; x is null where they are not finite.
numbers AS (
    SELECT table_version, id, id_rows, variable,
           if(isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS x
    FROM cells JOIN number_columns USING (variable)
),
updates AS (
    SELECT DISTINCT *, coalesce(epoch_us(received_ts) - epoch_us(event_ts) > 24 * 3600e6, false) AS is_late
    FROM feature_updates
),
contacts AS (
    SELECT DISTINCT *, date_trunc('week', make_timestamp(epoch_us(contacted_at)))::DATE AS week
    FROM campaign_contacts
)
