-- uses: timed_flights
SELECT origin AS airport_code,
    if(neighbours = 0, 0, 2 ** floor(log2(greatest(neighbours, 1))))::BIGINT AS congestion_band,
    count(*) AS total_flights, avg(neighbours) AS avg_neighbours,
    avg(flown_dep_delay) AS avg_dep_delay_min
FROM (
    SELECT f.recency, f.origin, f.flown_dep_delay, count(*) - 1 AS neighbours
    FROM timed_flights f
    JOIN timed_flights other ON other.origin = f.origin
        AND other.departure BETWEEN f.departure - to_minutes(30) AND f.departure + to_minutes(30)
    GROUP BY ALL
)
GROUP BY ALL
