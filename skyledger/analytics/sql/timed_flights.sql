-- uses: timed_reports
SELECT *
FROM timed_reports
QUALIFY recency = min(recency) OVER (
    PARTITION BY flight_date, airline_code, flight_number, origin_code, dest_code
)
