-- uses: silver_flights
SELECT year_month, airline_code, count(*) AS total_flights,
    count(*) FILTER (dq_delay_cause_mismatch) AS cause_mismatches,
    count(*) FILTER (dq_cancel_code_mismatch) AS cancel_mismatches,
    count(*) FILTER (dq_unknown_origin_airport) AS unknown_origins,
    count(*) FILTER (dq_unknown_dest_airport) AS unknown_dests,
    count(*) FILTER (dq_delay_cause_mismatch OR dq_cancel_code_mismatch
        OR dq_unknown_origin_airport OR dq_unknown_dest_airport) AS flagged_flights,
    100 * flagged_flights / total_flights AS flagged_pct
FROM silver_flights
GROUP BY year_month, airline_code
