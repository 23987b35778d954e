-- uses: route_flights
SELECT c.flight_date, c.airline_code, c.flight_number, c.origin_code, c.dest_code,
    n.flight_date AS next_flight_date, n.flight_number AS next_flight_number,
    date_diff('minute', c.departure, n.departure) AS wait_min
FROM route_flights c
LEFT JOIN (FROM route_flights WHERE NOT is_cancelled) AS n
    ON n.airline_code = c.airline_code AND n.origin = c.origin AND n.dest = c.dest
    AND n.departure > c.departure
WHERE c.is_cancelled AND c.departure IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.recency ORDER BY n.departure, n.flight_date, n.flight_number NULLS FIRST
) = 1
