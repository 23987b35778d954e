-- uses: silver_outcomes
SELECT year_month, flight_year, flight_month,
    origin_code, origin_city, origin_state, origin_lat, origin_lon,
    count(*) AS total_departures, sum(cancelled)::BIGINT AS cancelled_departures,
    avg(flown_dep_delay) AS avg_dep_delay_min, avg(flown_arr_delay) AS avg_arr_delay_min,
    quantile_disc(flown_arr_delay, 0.95) AS p95_arr_delay,
    (20000 * sum(cancelled) + count(*)) // (2 * count(*)) / 100 AS cancellation_rate_pct,
    (20000 * sum(late) + count(*)) // (2 * count(*)) / 100 AS delay_rate_pct,
    count(DISTINCT airline_code) AS airlines_operating,
    count(DISTINCT dest_code) AS unique_destinations
FROM silver_outcomes
GROUP BY ALL
