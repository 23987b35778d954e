-- uses: timed_flights
SELECT origin AS airport_code, (dayofweek(departure) + 1)::INT AS day_of_week,
    hour(departure)::INT AS dep_hour, count(*) AS total_flights,
    count(*) FILTER (is_cancelled) AS cancelled_flights, count(*) FILTER (is_late) AS late_flights,
    avg(flown_dep_delay) AS avg_dep_delay_min
FROM timed_flights
WHERE origin IS NOT NULL AND departure IS NOT NULL
GROUP BY ALL
