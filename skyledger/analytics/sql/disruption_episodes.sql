-- uses: airport_days
SELECT airport_code, min(flight_date) AS first_date, max(flight_date) AS last_date,
    count(*)::INT AS episode_days, sum(departures)::BIGINT AS total_flights,
    sum(cancelled)::BIGINT AS cancelled_flights, sum(late)::BIGINT AS late_flights,
    sum(weather_minutes) AS weather_delay_min
FROM (
    SELECT *,
        flight_date - (row_number() OVER (PARTITION BY airport_code ORDER BY flight_date))::INT
            AS run
    FROM airport_days
    WHERE departures >= 3 AND cancelled + late >= departures / 2
)
GROUP BY airport_code, run
