-- Each aircraft's flown legs in order, with the leg before and the scheduled time in between.
-- uses: timed_flights
SELECT *, row_number() OVER rotation AS leg,
    lag(struct_pack(flight_number, origin_code, dest_code, dest, departure, arrival, arr_delay))
        OVER rotation AS inbound,
    date_diff('minute', lag(arrival) OVER rotation, departure) AS ground,
    coalesce(lag(dest) OVER rotation = origin AND ground BETWEEN 0 AND 360, false) AS is_turnaround
FROM timed_flights
WHERE NOT is_cancelled AND tail_number <> '' AND departure IS NOT NULL
WINDOW rotation AS (
    PARTITION BY tail_number
    ORDER BY departure, flight_date, airline_code NULLS FIRST, flight_number NULLS FIRST,
        origin_code NULLS FIRST, dest_code NULLS FIRST
)
