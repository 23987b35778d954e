-- uses: every_report
SELECT year_month, airline_code,
    count(*) FILTER (at_close) AS closing_flights,
    count(*) FILTER (at_close AND is_late) AS closing_late,
    count(*) FILTER (at_close AND is_cancelled) AS closing_cancelled,
    count(*) FILTER (at_last) AS final_flights,
    count(*) FILTER (at_last AND is_late) AS final_late,
    count(*) FILTER (at_last AND is_cancelled) AS final_cancelled
FROM (
    SELECT *, NOT is_cancelled AND arr_delay > 15 AS is_late,
        recency = min(recency) OVER flight AS at_last,
        recency = min(recency) FILTER (
            ingestion_time < date_trunc('month', flight_date) + INTERVAL 2 MONTH
        ) OVER flight AS at_close
    FROM every_report
    WHERE flight_date IS NOT NULL
    WINDOW flight AS (PARTITION BY flight_date, airline_code, flight_number, origin_code, dest_code)
)
GROUP BY ALL
