SELECT * EXCLUDE (rn1, rn2) FROM published_drift WHERE rn1 = 1 AND rn2 = 2
