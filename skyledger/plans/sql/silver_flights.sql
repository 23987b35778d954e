-- uses: enriched_per_table
SELECT * EXCLUDE (is_update, recency) FROM enriched_per_table WHERE NOT is_update
