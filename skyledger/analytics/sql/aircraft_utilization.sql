-- uses: dedup_latest
SELECT tail_number, year_month,
    first(airline_code ORDER BY airline_legs DESC, airline_code) FILTER (airline_code IS NOT NULL)
        AS main_airline,
    count(*) AS legs, count(DISTINCT flight_date) AS active_days,
    sum(actual_elapsed_time) / 60 AS block_hours, sum(air_time) / 60 AS air_hours,
    sum(distance) FILTER (distance BETWEEN 1 AND 10000) AS miles
FROM (
    SELECT *, count(*) OVER (PARTITION BY tail_number, year_month, airline_code) AS airline_legs
    FROM dedup_latest
    WHERE NOT is_cancelled AND tail_number <> '' AND flight_date IS NOT NULL
)
GROUP BY tail_number, year_month
