-- Dated flights of a known airline between two known codes, with their undirected route.
-- uses: timed_flights
SELECT *, least(origin, dest) AS route_origin, greatest(origin, dest) AS route_dest
FROM timed_flights
WHERE flight_date IS NOT NULL AND airline_code IS NOT NULL
    AND origin IS NOT NULL AND dest IS NOT NULL
