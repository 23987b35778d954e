-- One row: the minutes of each of the five causes, over the flown rows that lost time.
-- uses: silver_flights
SELECT [coalesce(sum(carrier_delay), 0), coalesce(sum(weather_delay), 0),
    coalesce(sum(nas_delay), 0), coalesce(sum(security_delay), 0),
    coalesce(sum(late_aircraft_delay), 0)] AS minutes
FROM silver_flights
WHERE NOT is_cancelled AND arr_delay > 0
