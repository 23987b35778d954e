-- uses: timed_flights
SELECT grouping(flight_year) = 0 AS by_year, grouping(airline_code) = 0 AS by_airline,
    grouping(origin_state) = 0 AS by_state, flight_year, airline_code, origin_state,
    count(*) AS total_flights, count(*) FILTER (is_cancelled) AS cancelled_flights,
    count(*) FILTER (is_late) AS late_flights, avg(flown_arr_delay) AS avg_arr_delay_min,
    count(DISTINCT nullif(tail_number, '')) AS aircraft
FROM timed_flights
GROUP BY CUBE (flight_year, airline_code, origin_state)
HAVING count(*) > 0
