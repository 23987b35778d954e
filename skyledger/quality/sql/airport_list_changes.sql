-- uses: clean_airports, load_airport_documents, timed_flights
WITH next_list AS (SELECT * EXCLUDE (file_name) FROM load_airport_documents),
differing AS (
    SELECT iata FROM (FROM clean_airports EXCEPT ALL FROM next_list)
    UNION
    SELECT iata FROM (FROM next_list EXCEPT ALL FROM clean_airports)
), counted AS (
    SELECT iata,
        (SELECT count(*) FROM clean_airports a WHERE a.iata = differing.iata) AS old_entries,
        (SELECT count(*) FROM next_list a WHERE a.iata = differing.iata) AS new_entries,
        (SELECT count(*) FROM timed_flights WHERE iata IN (origin, dest)) AS flights_touched
    FROM differing
)
SELECT iata,
    if(old_entries = 0, 'ADDED', if(new_entries = 0, 'REMOVED', 'CHANGED')) AS change_type,
    old_entries, new_entries, flights_touched
FROM counted
