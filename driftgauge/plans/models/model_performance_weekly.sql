WITH scored AS (
    SELECT *, responded::INT AS y,
           rank() OVER (PARTITION BY model_id, week, responded IS NULL ORDER BY score)
           + (count(*) OVER (PARTITION BY model_id, week, responded IS NULL, score) - 1) / 2 AS mid_rank
    FROM contacts WHERE model_id IS NOT NULL AND week IS NOT NULL AND score BETWEEN 0 AND 1
)
SELECT model_id, week, count(*) AS contacts, avg(score) AS mean_score, count(y) AS labelled,
       avg(y) AS response_rate, avg((score - y) ** 2) AS brier,
       (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM scored GROUP BY model_id, week
