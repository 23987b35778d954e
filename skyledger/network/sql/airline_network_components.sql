-- uses: network_flights
WITH RECURSIVE links AS (
    SELECT flight_year, airline_code, origin, dest FROM network_flights
    UNION
    SELECT flight_year, airline_code, dest, origin FROM network_flights
), joined AS (
    SELECT flight_year, airline_code, origin AS airport_code, origin AS reached FROM links
    UNION
    SELECT j.flight_year, j.airline_code, j.airport_code, l.dest
    FROM joined j
    JOIN links l ON l.flight_year = j.flight_year AND l.airline_code = j.airline_code
        AND l.origin = j.reached
)
SELECT flight_year, airline_code, airport_code, min(reached) AS component,
    count(*) AS component_size
FROM joined
WHERE airline_code IS NOT NULL
GROUP BY ALL
