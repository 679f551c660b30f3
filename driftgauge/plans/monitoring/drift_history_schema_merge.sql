SELECT * EXCLUDE (rn1, rn2) REPLACE (if(rn1 = 2, freq_diff, NULL) AS freq_diff),
       if(rn1 = 1, 5.0, NULL)::DOUBLE AS drift_threshold
FROM published_drift WHERE rn1 <= 2 AND rn2 = rn1 + 1
