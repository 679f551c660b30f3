WITH compared AS (SELECT rn = 1 AS on_latest, variable, x FROM numbers JOIN weeks USING (table_version) WHERE rn <= 2),
ranked AS (
    SELECT variable, x, count(*) OVER (PARTITION BY variable ORDER BY x) AS upto,
           count(*) OVER (PARTITION BY variable) AS n
    FROM compared WHERE NOT on_latest AND x IS NOT NULL
),
cuts AS (SELECT variable, k, min(x) AS cut FROM ranked, range(1, 10) t(k) WHERE upto * 10 >= k * n GROUP BY ALL),
banded AS (
    SELECT *, if(x IS NULL, 0, 1 + (SELECT count(*) FROM cuts WHERE cuts.variable = c.variable AND cut < x)) AS band
    FROM compared c
),
counted AS (
    SELECT variable, band::INT AS band, count(*) FILTER (on_latest) AS freq_latest,
           count(*) FILTER (NOT on_latest) AS freq_previous
    FROM banded GROUP BY ALL
)
SELECT *, round(freq_latest / nullif(sum(freq_latest) OVER w, 0) * 100, 4) AS pct_latest,
       round(freq_previous / nullif(sum(freq_previous) OVER w, 0) * 100, 4) AS pct_previous,
       round(pct_latest - pct_previous, 4) AS pct_diff, coalesce(abs(pct_diff) > 5, false) AS flagged
FROM counted WINDOW w AS (PARTITION BY variable)
