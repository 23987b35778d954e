-- uses: aircraft_legs
WITH chained AS (
    SELECT *, max(if(is_turnaround AND late_aircraft_delay > 0, NULL, leg)) OVER (
        PARTITION BY tail_number ORDER BY leg
    ) AS root_leg
    FROM aircraft_legs
), roots AS (
    SELECT *, [carrier_delay, weather_delay, nas_delay, security_delay] AS minutes,
        if(list_max(minutes) > 0,
            ['CARRIER', 'WEATHER', 'NAS', 'SECURITY'][list_position(minutes, list_max(minutes))],
            'UNKNOWN') AS root_cause
    FROM chained
    WHERE leg = root_leg
)
SELECT r.flight_date, r.airline_code, r.flight_number, r.origin_code, r.dest_code, r.tail_number,
    r.arr_delay, r.root_cause, count(*) AS knock_on_flights,
    sum(heir.late_aircraft_delay) AS knock_on_minutes
FROM roots r
JOIN chained heir ON heir.tail_number = r.tail_number AND heir.root_leg = r.leg AND heir.leg > r.leg
GROUP BY ALL
