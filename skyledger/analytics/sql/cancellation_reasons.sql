-- uses: dedup_latest
SELECT year_month, airline_code, count(*) AS cancelled_flights,
    count(*) FILTER (cancellation_code = 'A') AS by_carrier,
    count(*) FILTER (cancellation_code = 'B') AS by_weather,
    count(*) FILTER (cancellation_code = 'C') AS by_airspace,
    count(*) FILTER (cancellation_code = 'D') AS by_security,
    count(*) FILTER (cancellation_code NOT IN ('A', 'B', 'C', 'D')) AS other_code,
    count(*) FILTER (cancellation_code IS NULL) AS without_code
FROM dedup_latest
WHERE is_cancelled
GROUP BY ALL
