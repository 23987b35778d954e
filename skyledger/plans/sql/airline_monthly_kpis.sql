-- uses: silver_outcomes
SELECT year_month, flight_year, flight_month, airline_code,
    count(*) AS total_flights, sum(flights) AS total_flight_ops,
    sum(cancelled)::BIGINT AS cancelled_flights, sum(late)::BIGINT AS delayed_flights,
    avg(flown_arr_delay) AS avg_arr_delay_min, avg(flown_dep_delay) AS avg_dep_delay_min,
    quantile_disc(flown_arr_delay, 0.5) AS p50_arr_delay,
    quantile_disc(flown_arr_delay, 0.95) AS p95_arr_delay,
    sum(carrier_delay) AS total_carrier_delay_min, sum(weather_delay) AS total_weather_delay_min,
    sum(nas_delay) AS total_nas_delay_min, sum(security_delay) AS total_security_delay_min,
    sum(late_aircraft_delay) AS total_late_aircraft_delay_min,
    count(*) FILTER (delay_bucket = 'EARLY') AS early_flights,
    count(*) FILTER (delay_bucket = 'ON_TIME') AS on_time_flights,
    count(*) FILTER (delay_bucket = 'MINOR_DELAY') AS minor_delay_flights,
    count(*) FILTER (delay_bucket = 'MAJOR_DELAY') AS major_delay_flights,
    count(*) FILTER (delay_bucket = 'SEVERE_DELAY') AS severe_delay_flights,
    (20000 * sum(punctual) + count(*)) // (2 * count(*)) / 100 AS on_time_pct,
    (20000 * sum(cancelled) + count(*)) // (2 * count(*)) / 100 AS cancellation_rate_pct,
    (20000 * sum(late) + count(*)) // (2 * count(*)) / 100 AS delay_rate_pct,
    rank() OVER (PARTITION BY year_month ORDER BY on_time_pct DESC)::INT AS monthly_rank
FROM silver_outcomes
GROUP BY year_month, flight_year, flight_month, airline_code
