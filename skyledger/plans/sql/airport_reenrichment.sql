-- uses: dedup_latest, load_airport_documents
SELECT flight_date, airline_code, flight_number, origin_code, dest_code,
    o.airport_name AS origin_airport_name, o.airport_city AS origin_airport_city,
    o.airport_country AS origin_airport_country, o.lat AS origin_lat, o.lon AS origin_lon,
    o.tz_offset AS origin_tz_offset, o.tz_database AS origin_tz_database,
    d.airport_name AS dest_airport_name, d.airport_city AS dest_airport_city,
    d.airport_country AS dest_airport_country, d.lat AS dest_lat, d.lon AS dest_lon,
    d.tz_offset AS dest_tz_offset, d.tz_database AS dest_tz_database,
    o.iata IS NULL AS dq_unknown_origin_airport, d.iata IS NULL AS dq_unknown_dest_airport
FROM dedup_latest
LEFT JOIN load_airport_documents o ON o.iata = trim(origin_code, ' ')
LEFT JOIN load_airport_documents d ON d.iata = trim(dest_code, ' ')
