WITH triples AS (
    SELECT a.latest_week AS week, a.variable, a.latest_value AS middle,
           a.previous_value IS DISTINCT FROM a.latest_value AS went,
           a.previous_value IS NOT DISTINCT FROM b.latest_value AS back
    FROM traced a JOIN traced b ON b.rn1 = a.rn1 - 1 AND b.id = a.id AND b.variable = a.variable
)
SELECT week, variable, count(*) AS customers, count(*) FILTER (went) AS changed,
       count(*) FILTER (went AND back) AS flipped_back, count(*) FILTER (went AND back AND middle IS NULL) AS via_null,
       flipped_back / nullif(changed, 0) AS flip_rate
FROM triples GROUP BY week, variable
