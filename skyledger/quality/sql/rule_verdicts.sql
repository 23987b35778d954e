-- Silver with the list of rules that each row breaks.
-- uses: silver_flights
SELECT *, list_filter([
    if(flight_date IS NULL, 'valid_flight_date', NULL),
    if(airline_code IS NULL, 'valid_airline', NULL),
    if(origin_code IS NULL, 'valid_origin', NULL),
    if(dest_code IS NULL, 'valid_dest', NULL),
    if(origin_code <> dest_code, NULL, 'origin_ne_dest'),
    if(distance < 1 OR distance > 10000, 'valid_distance', NULL)
], lambda name: name IS NOT NULL) AS broken
FROM silver_flights
