SELECT * EXCLUDE (rn1) FROM published_crosstab
