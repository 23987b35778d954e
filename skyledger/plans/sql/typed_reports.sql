-- uses: every_report
SELECT * EXCLUDE (
    delay_bucket, dq_delay_cause_mismatch, dq_cancel_code_mismatch, is_update, recency
)
FROM every_report
WHERE NOT is_update
