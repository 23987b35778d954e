-- uses: silver_outcomes
SELECT year_month, airline_code, count(*) AS total_flights,
    sum(within_15)::BIGINT AS within_15_flights,
    (20000 * sum(within_15) + count(*)) // (2 * count(*)) / 100 AS within_15_pct
FROM silver_outcomes
GROUP BY ALL
