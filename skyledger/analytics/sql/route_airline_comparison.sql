-- uses: route_flights
SELECT *, (
    SELECT avg(flown_arr_delay)
    FROM route_flights rival
    WHERE rival.flight_year = own.flight_year AND rival.route_origin = own.route_origin
        AND rival.route_dest = own.route_dest AND rival.airline_code <> own.airline_code
) AS rivals_avg_arr_delay_min
FROM (
    SELECT flight_year, route_origin, route_dest, airline_code, count(*) AS total_flights,
        100 * total_flights / sum(total_flights) OVER route AS share_pct,
        count(*) OVER route AS route_airlines, avg(flown_arr_delay) AS avg_arr_delay_min
    FROM route_flights
    GROUP BY flight_year, route_origin, route_dest, airline_code
    WINDOW route AS (PARTITION BY flight_year, route_origin, route_dest)
) AS own
