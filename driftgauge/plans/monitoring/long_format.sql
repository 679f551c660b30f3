SELECT id AS customer_id, variable, value AS latest_value
FROM cells JOIN newest_categorical USING (variable) WHERE table_version = latest_version
