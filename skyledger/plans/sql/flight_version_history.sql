-- uses: every_report
WITH deliveries AS (
    SELECT *, (flight_date, airline_code, flight_number, origin_code, dest_code) AS flight,
        (tail_number, dep_delay, arr_delay, is_cancelled, is_diverted) AS state
    FROM every_report
    QUALIFY recency = min(recency) OVER (PARTITION BY flight, ingestion_time)
), changes AS (
    SELECT *
    FROM deliveries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY flight ORDER BY ingestion_time)
)
SELECT flight_date, airline_code, flight_number, origin_code, dest_code,
    (row_number() OVER timeline)::INT AS version,
    ingestion_time AS valid_from, lead(ingestion_time) OVER timeline AS valid_to,
    source_file, tail_number, dep_delay, arr_delay, is_cancelled, is_diverted
FROM changes
WINDOW timeline AS (PARTITION BY flight ORDER BY ingestion_time)
