-- uses: dedup_latest
SELECT year_month, airline_code, count(*) AS severe_flights,
    count(*) FILTER (arr_delay > 60) AS over_an_hour,
    count(*) FILTER (arr_delay IS NULL AND is_diverted) AS diverted,
    severe_flights - over_an_hour - diverted AS unreported
FROM dedup_latest
WHERE delay_bucket = 'SEVERE_DELAY'
GROUP BY year_month, airline_code
