-- A peak begins when a flight leaves or at midnight, so the flights are counted at those instants.
-- uses: flight_utc_times
WITH trips AS (
    SELECT *
    FROM flight_utc_times
    WHERE airline_code IS NOT NULL AND actual_arr_utc > actual_dep_utc
), instants AS (
    SELECT airline_code, actual_dep_utc AS instant FROM trips
    UNION
    SELECT airline_code, unnest(range(actual_dep_utc::DATE, actual_arr_utc, INTERVAL 1 DAY))
    FROM trips
)
SELECT i.airline_code, instant::DATE AS utc_date, count(*) AS peak_flights, instant AS peak_at
FROM instants i
JOIN trips t
    ON t.airline_code = i.airline_code AND actual_dep_utc <= instant AND instant < actual_arr_utc
GROUP BY i.airline_code, instant
QUALIFY row_number() OVER (
    PARTITION BY i.airline_code, utc_date ORDER BY count(*) DESC, instant
) = 1
