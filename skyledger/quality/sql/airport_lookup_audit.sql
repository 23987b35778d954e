-- uses: clean_airports, timed_flights
SELECT airport_code,
    CASE WHEN entries > 1 THEN 'REPEATED'
        WHEN airport_code IN (SELECT trim(iata, ' ') FROM airports) THEN 'REJECTED'
        WHEN nullif(upper(regexp_replace(airport_code, '[^A-Za-z0-9]', '', 'g')), '') IN (
            SELECT upper(regexp_replace(iata, '[^A-Za-z0-9]', '', 'g')) FROM clean_airports
        ) THEN 'MISSPELT'
        ELSE 'UNLISTED' END AS problem,
    entries, departures, arrivals
FROM (
    SELECT airport_code,
        (SELECT count(*) FROM clean_airports WHERE iata = airport_code) AS entries,
        (SELECT count(*) FROM timed_flights WHERE origin = airport_code) AS departures,
        (SELECT count(*) FROM timed_flights WHERE dest = airport_code) AS arrivals
    FROM (SELECT DISTINCT unnest([origin, dest]) AS airport_code FROM timed_flights)
)
WHERE airport_code IS NOT NULL AND entries <> 1
