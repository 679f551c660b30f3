SELECT * EXCLUDE (rn1, rn2) FROM published_drift
WHERE (rn1 <= 2 AND rn2 = rn1 + 1) OR (rn1 = 1 AND rn2 = 3 AND starts_with(variable, 'hh_'))
QUALIFY rn2 = max(rn2) OVER (PARTITION BY latest_version, variable)
