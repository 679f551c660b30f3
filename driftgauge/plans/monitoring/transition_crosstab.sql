SELECT * EXCLUDE (rn1) FROM published_crosstab WHERE rn1 = 1
