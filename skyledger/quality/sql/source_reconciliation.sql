-- uses: dedup_latest
WITH theirs AS (
    SELECT left(flightdate, 7) AS year_month, reporting_airline AS airline_code,
        (try_cast(flightdate AS DATE), reporting_airline, flight_number_reporting_airline,
            origin, dest) AS flight,
        (depdelay, arrdelay, cancelled <> 0) AS state
    FROM flight_extracts
    WHERE length(flightdate) = 10 AND try_cast(flightdate AS DATE)::VARCHAR = flightdate
), ours AS (
    SELECT year_month, airline_code,
        (flight_date, airline_code, flight_number, origin_code, dest_code) AS flight,
        (dep_delay, arr_delay, is_cancelled) AS state
    FROM dedup_latest
    WHERE year_month IN (SELECT year_month FROM theirs)
), verdicts AS (
    SELECT coalesce(ours.year_month, theirs.year_month) AS year_month,
        coalesce(ours.airline_code, theirs.airline_code) AS airline_code,
        CASE WHEN theirs.flight IS NULL THEN 'ours' WHEN ours.flight IS NULL THEN 'theirs'
            WHEN bool_and(ours.state IS NOT DISTINCT FROM theirs.state) THEN 'same'
            ELSE 'different' END AS verdict
    FROM ours FULL JOIN theirs ON ours.flight IS NOT DISTINCT FROM theirs.flight
    GROUP BY 1, 2, ours.flight, theirs.flight
)
SELECT year_month, airline_code,
    count(*) FILTER (verdict = 'ours') AS only_in_reports,
    count(*) FILTER (verdict = 'theirs') AS only_in_extracts,
    count(*) FILTER (verdict = 'same') AS agreeing,
    count(*) FILTER (verdict = 'different') AS differing
FROM verdicts
GROUP BY ALL
