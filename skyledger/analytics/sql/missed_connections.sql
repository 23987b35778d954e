-- uses: route_flights
SELECT a.year_month, a.airline_code, a.dest AS airport_code, count(*) AS connections,
    count(*) FILTER (a.is_cancelled OR b.is_cancelled) AS cancelled_connections,
    count(*) FILTER (
        date_diff('minute', a.arrival, b.departure) + b.flown_dep_delay - a.flown_arr_delay < 30
    ) AS missed_connections
FROM route_flights a
JOIN route_flights b ON b.airline_code = a.airline_code AND b.origin = a.dest AND b.dest <> a.origin
    AND b.departure BETWEEN a.arrival + to_minutes(45) AND a.arrival + to_minutes(180)
GROUP BY ALL
