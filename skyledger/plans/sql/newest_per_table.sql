-- The newest report of each flight key, in the reports and in the updates separately.
-- uses: every_report
SELECT *
FROM every_report
QUALIFY recency = min(recency) OVER (
    PARTITION BY is_update, flight_date, airline_code, flight_number, origin_code, dest_code
)
