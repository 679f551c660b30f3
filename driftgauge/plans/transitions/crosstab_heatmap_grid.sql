WITH filled AS (
    SELECT variable, if(rows_previous IS NULL, '(absent)', previous_category) AS previous_label,
           if(rows_latest IS NULL, '(absent)', latest_category) AS latest_label, count(*) AS n
    FROM matched JOIN newest_categorical USING (rn1, variable) GROUP BY ALL
),
axis AS (SELECT variable, previous_label FROM filled UNION SELECT variable, latest_label FROM filled)
SELECT variable, previous_label, latest_label, coalesce(n, 0) AS pairs,
       (sum(pairs) OVER (PARTITION BY variable, previous_label))::BIGINT AS previous_total,
       (sum(pairs) OVER (PARTITION BY variable, latest_label))::BIGINT AS latest_total,
       if(previous_total = 0, 0, pairs / previous_total * 100) AS pct_of_previous
FROM axis
JOIN axis AS other(variable, latest_label) USING (variable)
LEFT JOIN filled USING (variable, previous_label, latest_label)
