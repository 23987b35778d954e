-- uses: every_report
SELECT flight_date, airline_code, flight_number, origin_code, dest_code, source_file,
    ingestion_time, is_cancelled, cancellation_code, arr_delay, delay_bucket,
    dq_delay_cause_mismatch, dq_cancel_code_mismatch
FROM every_report
WHERE NOT is_update
