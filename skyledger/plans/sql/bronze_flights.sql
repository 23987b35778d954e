SELECT * EXCLUDE (folder_year, folder_month, file_name, landed_at),
    file_name AS source_file, make_timestamp(epoch_us(landed_at)) AS ingestion_time
FROM flight_reports
