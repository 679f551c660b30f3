WITH counted AS (
    SELECT tag, count(*) FILTER (on_latest) AS freq_latest, count(*) FILTER (NOT on_latest) AS freq_previous
    FROM (SELECT on_latest, unnest(list_distinct(interest_tags)) AS tag FROM newest_rows)
    WHERE tag IS NOT NULL GROUP BY tag
),
totals AS (SELECT count(*) FILTER (on_latest) AS latest, count(*) FILTER (NOT on_latest) AS previous FROM newest_rows)
SELECT counted.*, round(freq_latest / nullif(latest, 0) * 100, 4) AS pct_latest,
       round(freq_previous / nullif(previous, 0) * 100, 4) AS pct_previous,
       round(pct_latest - pct_previous, 4) AS pct_diff, coalesce(abs(pct_diff) > 5, false) AS flagged
FROM counted, totals
