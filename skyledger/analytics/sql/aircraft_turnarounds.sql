-- uses: aircraft_legs
SELECT flight_date, airline_code, flight_number, origin_code, dest_code, tail_number,
    inbound.flight_number AS inbound_flight_number, inbound.origin_code AS inbound_origin_code,
    inbound.arr_delay AS inbound_arr_delay, dep_delay, ground::INT AS scheduled_ground_min,
    ground + dep_delay - inbound.arr_delay AS actual_ground_min
FROM aircraft_legs
WHERE is_turnaround
