-- uses: timed_flights
SELECT *
FROM timed_flights
WHERE NOT is_cancelled AND flight_date IS NOT NULL AND origin <> dest
    AND regexp_full_match(origin, '[A-Z]{3}') AND regexp_full_match(dest, '[A-Z]{3}')
