-- uses: timed_flights
SELECT origin AS airport_code, origin_code, origin_city, origin_state, count(*) AS total_flights,
    min(flight_date) AS first_date, max(flight_date) AS last_date,
    row_number() OVER (
        PARTITION BY origin
        ORDER BY count(*) DESC, origin_code, origin_city NULLS FIRST, origin_state NULLS FIRST
    ) = 1 AS is_main
FROM timed_flights
WHERE origin IS NOT NULL
GROUP BY origin, origin_code, origin_city, origin_state
QUALIFY count(*) OVER (PARTITION BY origin) > 1
