WITH inputs AS (
    SELECT DISTINCT model_id, feature_name AS variable
    FROM (SELECT model_id, unnest(model_inputs, recursive := true) FROM marketing_models WHERE is_live)
)
SELECT model_id, variable, previous_value IS DISTINCT FROM latest_value AS value_changed, count(*) AS contacts,
       avg(score) AS mean_score, avg(responded::INT) AS response_rate, avg((score - responded::INT) ** 2) AS brier
FROM traced JOIN contacts ON customer_id = id JOIN inputs USING (model_id, variable)
WHERE rn1 = 1 AND contacted_at >= latest_ts AND score BETWEEN 0 AND 1 AND responded IS NOT NULL
GROUP BY ALL
