-- uses: timed_flights
SELECT year_month, airport_code,
    count(*) FILTER (dest = airport_code) AS scheduled_arrivals,
    count(*) FILTER (origin = airport_code) AS scheduled_departures,
    count(*) FILTER (dest = airport_code AND is_cancelled) AS cancelled_arrivals,
    count(*) FILTER (dest = airport_code AND is_diverted) AS diverted_arrivals,
    count(*) FILTER (dest = airport_code AND is_late) AS late_arrivals,
    avg(flown_arr_delay) FILTER (dest = airport_code) AS avg_arr_delay_min
FROM (SELECT *, unnest(list_distinct([origin, dest])) AS airport_code FROM timed_flights)
GROUP BY year_month, airport_code
