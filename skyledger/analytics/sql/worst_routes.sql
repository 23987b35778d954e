-- uses: route_flights
SELECT flight_year, airline_code,
    (row_number() OVER (airline ORDER BY sum(arr_delay) DESC, route_origin, route_dest))::INT
        AS route_rank,
    route_origin, route_dest, count(*) AS late_flights, sum(arr_delay) AS late_minutes,
    100 * late_minutes / sum(late_minutes) OVER airline AS share_pct
FROM route_flights
WHERE is_late
GROUP BY flight_year, airline_code, route_origin, route_dest
WINDOW airline AS (PARTITION BY flight_year, airline_code)
QUALIFY route_rank <= 10
