-- uses: enriched_per_table
SELECT * EXCLUDE (is_update, recency),
    CASE WHEN NOT is_update THEN 'KEPT' WHEN bool_and(is_update) OVER flight THEN 'INSERTED'
        ELSE 'UPDATED' END AS merge_action
FROM enriched_per_table
WINDOW flight AS (PARTITION BY flight_date, airline_code, flight_number, origin_code, dest_code)
QUALIFY rank() OVER (flight ORDER BY ingestion_time DESC, source_file DESC, is_update) = 1
