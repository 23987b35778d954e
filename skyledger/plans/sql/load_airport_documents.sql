-- uses: document_entries
SELECT file_name, trim(entry ->> 'iata', ' ') AS iata, entry ->> 'name' AS airport_name,
    entry ->> 'city' AS airport_city, entry ->> 'country' AS airport_country,
    try_cast(entry ->> 'latitude' AS DOUBLE) AS lat,
    try_cast(entry ->> 'longitude' AS DOUBLE) AS lon,
    try_cast(entry ->> 'timezone' AS DOUBLE) AS tz_offset,
    entry ->> 'tz_database' AS tz_database
FROM document_entries
WHERE (entry ->> 'iata') NOT IN ('', '\N')
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
