SELECT latest_week, variable, category, freq_previous, freq_latest, pct_diff, share_ratio, z_score
FROM (
    SELECT *, freq_latest / total_latest AS p, freq_previous / total_previous AS q,
           (freq_latest + freq_previous) / (total_latest + total_previous) AS pooled,
           p / nullif(q, 0) AS share_ratio,
           (p - q) / nullif(sqrt(pooled * (1 - pooled) * (1 / total_latest + 1 / total_previous)), 0) AS z_score
    FROM filled_drift
)
WHERE abs(pct_diff) <= 5 AND greatest(p, q) >= 1.5 * least(p, q) AND abs(z_score) > 4
