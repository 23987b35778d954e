-- Each airport's departures by day.
-- uses: timed_flights
SELECT origin AS airport_code, flight_date, count(*) AS departures,
    count(*) FILTER (is_cancelled) AS cancelled, count(*) FILTER (is_late) AS late,
    sum(coalesce(weather_delay, 0)) AS weather_minutes,
    count(flown_dep_delay) AS delays, avg(flown_dep_delay) AS mean_delay
FROM timed_flights
WHERE origin IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
