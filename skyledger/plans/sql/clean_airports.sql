SELECT trim(iata, ' ') AS iata, name AS airport_name, city AS airport_city,
    country AS airport_country, try_cast(latitude AS DOUBLE) AS lat,
    try_cast(longitude AS DOUBLE) AS lon, try_cast(timezone AS DOUBLE) AS tz_offset, tz_database
FROM airports
WHERE airports.iata NOT IN ('', '\N') AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
