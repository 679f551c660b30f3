SELECT * EXCLUDE (rn1, rn2) FROM published_drift WHERE rn1 <= 2 AND rn2 = rn1 + 1
