WITH jumps AS (
    SELECT latest_week, l.variable, s.variable AS segment_by, coalesce(s.value, '(null)') AS segment,
           log10(l.x / p.x) AS jump
    FROM neighbours
    JOIN numbers l ON l.table_version = latest_version
    JOIN numbers p ON p.table_version = previous_version AND p.id = l.id AND p.variable = l.variable
    JOIN cells s ON s.table_version = latest_version AND s.id = l.id AND s.variable IN ('hh_region', 'source_system')
    WHERE l.id_rows = 1 AND p.id_rows = 1 AND l.x > 0 AND p.x > 0
),
counted AS (
    SELECT latest_week, variable, segment_by, segment,
           if(abs(jump - round(jump)) <= 0.05, round(jump)::INT, NULL) AS power_of_ten, count(*) AS customers
    FROM jumps GROUP BY ALL
)
SELECT *, (sum(customers) OVER (PARTITION BY latest_week, variable, segment_by, segment))::BIGINT AS compared,
       round(customers / compared * 100, 4) AS pct_rescaled
FROM counted QUALIFY power_of_ten <> 0 AND customers >= 10 AND pct_rescaled > 5
