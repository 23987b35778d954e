-- uses: timed_flights
SELECT airline_code, flight_number, origin_code, dest_code,
    min(year_month) AS first_month, max(year_month) AS last_month, count(*)::INT AS chronic_months,
    sum(scheduled)::BIGINT AS total_flights, sum(disrupted)::BIGINT AS disrupted_flights
FROM (
    SELECT airline_code, flight_number, origin_code, dest_code, year_month,
        count(*) AS scheduled, count(*) FILTER (is_cancelled OR is_late) AS disrupted,
        min(flight_year * 12 + flight_month) - row_number() OVER (
            PARTITION BY airline_code, flight_number, origin_code, dest_code ORDER BY year_month
        ) AS run
    FROM timed_flights
    WHERE flight_date IS NOT NULL AND airline_code IS NOT NULL AND flight_number IS NOT NULL
        AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    GROUP BY airline_code, flight_number, origin_code, dest_code, year_month
    HAVING scheduled >= 10 AND disrupted > scheduled / 2
)
GROUP BY airline_code, flight_number, origin_code, dest_code, run
