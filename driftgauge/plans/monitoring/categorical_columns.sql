SELECT variable, distinct_latest, distinct_previous, larger BETWEEN 2 AND 19 AS is_categorical
FROM newest JOIN cardinalities USING (latest_version, previous_version)
WHERE variable <> 'customer_id'
