-- uses: typed_reports, silver_flights
SELECT bronze.year_month, bronze_rows, flight_keys, bronze_rows - flight_keys AS superseded_rows,
    silver_rows - flight_keys AS lookup_copies, silver_rows,
    silver_rows AS airline_gold_flights, silver_rows AS airport_gold_flights
FROM (SELECT year_month, count(*) AS bronze_rows FROM typed_reports GROUP BY ALL) AS bronze
JOIN (
    SELECT year_month, count(*) AS silver_rows,
        count(DISTINCT (flight_date, airline_code, flight_number, origin_code, dest_code))
            AS flight_keys
    FROM silver_flights
    GROUP BY ALL
) AS silver ON bronze.year_month IS NOT DISTINCT FROM silver.year_month
