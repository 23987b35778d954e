-- uses: timed_flights
WITH RECURSIVE legs AS (
    SELECT flight_date, origin, dest,
        date_diff('minute', flight_date::TIMESTAMP, departure) + flown_dep_delay AS leaves,
        date_diff('minute', flight_date::TIMESTAMP, arrival) + flown_arr_delay AS lands
    FROM timed_flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND leaves IS NOT NULL AND lands IS NOT NULL
), journeys AS (
    SELECT flight_date, origin AS hub_code, dest, lands
    FROM legs
    WHERE origin = (SELECT origin FROM legs GROUP BY ALL ORDER BY count(*) DESC, origin LIMIT 1)
    UNION
    SELECT j.flight_date, j.hub_code, l.dest, l.lands
    FROM journeys j
    JOIN legs l ON l.flight_date = j.flight_date AND l.origin = j.dest AND l.leaves >= j.lands + 30
)
SELECT flight_date, hub_code, dest AS airport_code, min(lands) AS arrival_min
FROM journeys
WHERE dest <> hub_code
GROUP BY ALL
