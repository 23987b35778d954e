-- uses: silver_outcomes
SELECT year_month, count(*) AS total_flights,
    (20000 * sum(punctual) + count(*)) // (2 * count(*)) / 100 AS on_time_pct,
    (20000 * sum(late) + count(*)) // (2 * count(*)) / 100 AS delay_rate_pct,
    (20000 * sum(cancelled) + count(*)) // (2 * count(*)) / 100 AS cancellation_rate_pct,
    avg(flown_arr_delay) AS avg_arr_delay_min, avg(flown_dep_delay) AS avg_dep_delay_min
FROM silver_outcomes
GROUP BY ALL
