-- uses: typed_reports
SELECT airline_code, flight_date + 1 AS gap_start,
    lead(flight_date) OVER (PARTITION BY airline_code ORDER BY flight_date) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS missing_days
FROM typed_reports
WHERE airline_code IS NOT NULL AND flight_date IS NOT NULL
QUALIFY missing_days > 0
