SELECT * EXCLUDE (on_latest) FROM newest_rows WHERE NOT on_latest
