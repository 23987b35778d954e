-- uses: airport_days
SELECT *, 0.6745 * (avg_dep_delay_min - typical_delay_min)
    / nullif(median(abs(avg_dep_delay_min - typical_delay_min)) OVER airport, 0) AS score
FROM (
    SELECT airport_code, flight_date, delays AS departures, mean_delay AS avg_dep_delay_min,
        median(mean_delay) OVER (PARTITION BY airport_code) AS typical_delay_min
    FROM airport_days
    WHERE delays > 0
)
WINDOW airport AS (PARTITION BY airport_code)
QUALIFY score > 3.5 AND count(*) OVER airport >= 20
