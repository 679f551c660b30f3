SELECT * EXCLUDE (rn1, rn2) FROM published_drift WHERE rn2 = rn1 + 1
