-- uses: enriched_per_table
SELECT year_month, count(*) AS total_flights, count(*) FILTER (is_cancelled) AS cancelled_flights,
    count(*) FILTER (NOT is_cancelled AND arr_delay > 15) AS late_flights,
    sum(arr_delay) AS arr_delay_sum, max(ingestion_time) AS last_ingestion_time
FROM (
    SELECT *
    FROM enriched_per_table
    WHERE NOT is_update OR flight_year = 2022
    QUALIFY recency = min(recency) OVER (
        PARTITION BY flight_date, airline_code, flight_number, origin_code, dest_code
    )
)
GROUP BY ALL
