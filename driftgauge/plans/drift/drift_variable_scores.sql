WITH fractions AS (
    SELECT *, freq_latest / total_latest AS p, freq_previous / total_previous AS q,
           (freq_latest + freq_previous) / (total_latest + total_previous) AS pooled
    FROM filled_drift
)
SELECT latest_week, variable, count(*) AS categories, sum(abs(p - q)) / 2 AS total_variation,
       sum(if(p > 0, p * log2(p / ((p + q) / 2)), 0) + if(q > 0, q * log2(q / ((p + q) / 2)), 0)) / 2 AS js_divergence,
       sum((greatest(p, 1e-4) - greatest(q, 1e-4)) * ln(greatest(p, 1e-4) / greatest(q, 1e-4))) AS psi,
       sum((freq_latest - pooled * total_latest) ** 2 / (pooled * total_latest)
           + (freq_previous - pooled * total_previous) ** 2 / (pooled * total_previous)) AS chi_square
FROM fractions GROUP BY ALL
