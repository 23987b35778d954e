-- uses: flight_version_history
WITH versions AS (
    SELECT *, (flight_date, airline_code, flight_number, origin_code, dest_code) AS flight
    FROM flight_version_history
)
SELECT year(v.flight_date)::INT AS flight_year, v.airline_code,
    count(DISTINCT v.flight) AS total_flights, count(DISTINCT p.flight) AS corrected_flights,
    count(p.version) AS corrections,
    count(p.version) FILTER (v.tail_number IS DISTINCT FROM p.tail_number) AS tail_number_changes,
    count(p.version) FILTER (v.dep_delay IS DISTINCT FROM p.dep_delay) AS dep_delay_changes,
    count(p.version) FILTER (v.arr_delay IS DISTINCT FROM p.arr_delay) AS arr_delay_changes,
    count(p.version) FILTER (v.is_cancelled IS DISTINCT FROM p.is_cancelled)
        AS is_cancelled_changes,
    count(p.version) FILTER (v.is_diverted IS DISTINCT FROM p.is_diverted) AS is_diverted_changes,
    avg(epoch(p.valid_to - p.valid_from) / 86400) AS avg_days_until_corrected
FROM versions v
LEFT JOIN versions p ON p.flight IS NOT DISTINCT FROM v.flight AND p.version = v.version - 1
GROUP BY ALL
