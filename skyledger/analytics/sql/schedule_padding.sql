-- uses: route_flights
SELECT flight_year, airline_code, origin AS from_code, dest AS to_code, count(*) AS total_flights,
    avg(crs_elapsed_time) AS avg_scheduled_min,
    quantile_disc(actual_elapsed_time, 0.5) AS median_actual_min,
    quantile_disc(actual_elapsed_time, 0.75) AS p75_actual_min,
    count(*) FILTER (actual_elapsed_time <= crs_elapsed_time) AS within_schedule_flights
FROM route_flights
WHERE NOT is_cancelled AND crs_elapsed_time > 0 AND actual_elapsed_time > 0
GROUP BY ALL
