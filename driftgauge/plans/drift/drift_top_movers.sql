SELECT latest_week,
       (row_number() OVER (PARTITION BY latest_week ORDER BY abs(pct_diff) DESC, variable, category))::INT AS place,
       variable, category, pct_previous, pct_latest, pct_diff, abs(pct_diff) > 5 AS flagged
FROM filled_drift QUALIFY place <= 10
