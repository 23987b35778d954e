-- uses: dedup_latest
WITH routes AS (
    SELECT airline_code, flight_year,
        least(trim(origin_code, ' '), trim(dest_code, ' ')) AS route_origin,
        greatest(trim(origin_code, ' '), trim(dest_code, ' ')) AS route_dest,
        count(*) AS n, 100 * avg((delay_bucket IN ('EARLY', 'ON_TIME'))::INT) AS rate
    FROM dedup_latest
    WHERE flight_date IS NOT NULL AND airline_code IS NOT NULL
        AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT airline_code, flight_year, sum(n) AS total, sum(n * rate) / sum(n) AS overall
    FROM routes GROUP BY ALL
)
SELECT airline_code, flight_year, route_origin, route_dest,
    coalesce(b.n, 0) AS total_flights, coalesce(a.n, 0) AS prev_flights,
    coalesce(b.rate - a.rate, 0) * (total_flights / yb.total + prev_flights / ya.total) / 2
        AS punctuality_points,
    (total_flights / yb.total - prev_flights / ya.total)
        * (list_avg([a.rate, b.rate]) - (ya.overall + yb.overall) / 2) AS mix_points
FROM routes b
FULL JOIN (SELECT * REPLACE (flight_year + 1 AS flight_year) FROM routes) a
    USING (airline_code, flight_year, route_origin, route_dest)
JOIN years yb USING (airline_code, flight_year)
JOIN (SELECT * REPLACE (flight_year + 1 AS flight_year) FROM years) ya
    USING (airline_code, flight_year)
