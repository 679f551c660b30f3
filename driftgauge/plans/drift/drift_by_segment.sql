WITH counted AS (
    SELECT s.variable AS segment_by, coalesce(s.value, '(null)') AS segment, v.variable,
           coalesce(v.value, '(null)') AS category,
           count(*) FILTER (v.table_version = latest_version) AS freq_latest,
           count(*) FILTER (v.table_version = previous_version) AS freq_previous
    FROM cells v JOIN newest_monitored USING (variable) JOIN cells s USING (row_no)
    WHERE v.table_version IN (latest_version, previous_version)
      AND s.variable IN ('hh_region', 'source_system') AND s.variable <> v.variable
    GROUP BY ALL
),
shares AS (
    SELECT *, round(freq_latest / nullif(sum(freq_latest) OVER w, 0) * 100, 4) AS pct_latest,
           round(freq_previous / nullif(sum(freq_previous) OVER w, 0) * 100, 4) AS pct_previous,
           round(pct_latest - pct_previous, 4) AS pct_diff, coalesce(abs(pct_diff) > 5, false) AS flagged
    FROM counted WINDOW w AS (PARTITION BY segment_by, segment, variable)
)
SELECT shares.*, flagged AND drift_flag <> 'Significant Change' AS hidden
FROM shares JOIN published_drift USING (variable, category) WHERE rn1 = 1 AND rn2 = 2
