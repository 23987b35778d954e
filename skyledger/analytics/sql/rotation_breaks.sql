-- uses: aircraft_legs
SELECT flight_date, airline_code, flight_number, origin_code, dest_code, tail_number,
    if(inbound.dest = origin, 'OVERLAP', 'ELSEWHERE') AS problem,
    inbound.flight_number AS inbound_flight_number, inbound.dest_code AS inbound_dest_code
FROM aircraft_legs
WHERE departure <= inbound.departure + INTERVAL 1 DAY
    AND (inbound.dest <> origin OR inbound.dest = origin AND ground < 0)
