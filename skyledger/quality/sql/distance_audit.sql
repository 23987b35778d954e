-- The great-circle distance is taken from the chord between two points on the unit sphere.
-- uses: clean_airports, timed_flights
WITH points AS (
    SELECT iata, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
        sin(radians(lat))] AS point
    FROM clean_airports
    QUALIFY count(*) OVER (PARTITION BY iata) = 1
)
SELECT origin AS from_code, dest AS to_code, miles AS great_circle_miles,
    count(*) AS total_flights, avg(distance) AS avg_reported_miles,
    count(*) FILTER (abs(distance - miles) > 0.05 * miles) AS suspect_flights
FROM (
    SELECT origin, dest, distance,
        2 * 3958.8 * asin(least(1, list_distance(o.point, d.point) / 2)) AS miles
    FROM timed_flights
    JOIN points o ON o.iata = origin
    JOIN points d ON d.iata = dest
    WHERE origin <> dest
)
GROUP BY origin, dest, miles
