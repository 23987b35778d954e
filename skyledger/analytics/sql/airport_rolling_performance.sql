-- uses: airport_days
SELECT d.airport_code, d.flight_date, d.departures,
    (sum(e.departures) FILTER (d.flight_date - e.flight_date < 7))::BIGINT AS departures_7d,
    sum(e.departures)::BIGINT AS departures_28d,
    100 * sum(e.late) FILTER (d.flight_date - e.flight_date < 7) / departures_7d AS late_pct_7d,
    100 * sum(e.late) / departures_28d AS late_pct_28d
FROM airport_days d
JOIN airport_days e
    ON e.airport_code = d.airport_code AND d.flight_date - e.flight_date BETWEEN 0 AND 27
GROUP BY d.airport_code, d.flight_date, d.departures
