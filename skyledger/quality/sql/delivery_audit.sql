-- uses: dedup_latest
SELECT *, (
    SELECT count(*) FROM dedup_latest WHERE source_file = file_name AND ingestion_time = landed_at
) AS current_flights
FROM (
    SELECT file_name, landed AS landed_at, count(*) AS reports,
        count(*) - count(DISTINCT declared) AS repeated_rows,
        count(*) - count(flight_date) AS undated_rows,
        count(*) FILTER (year(flight_date) <> folder_year OR month(flight_date) <> folder_month)
            AS misfiled_rows,
        max(landed::DATE - flight_date)::INT AS max_lag_days
    FROM (
        SELECT *, make_timestamp(epoch_us(landed_at)) AS landed,
            row(*COLUMNS(* EXCLUDE (folder_year, folder_month, file_name, landed_at))) AS declared,
            CASE WHEN length(flightdate) = 10 AND try_cast(flightdate AS DATE)::VARCHAR = flightdate
                THEN try_cast(flightdate AS DATE) END AS flight_date
        FROM flight_reports
    )
    GROUP BY file_name, landed
)
