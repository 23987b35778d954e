-- uses: newest_per_table
SELECT * EXCLUDE (is_update, recency) FROM newest_per_table WHERE NOT is_update
