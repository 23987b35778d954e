-- The offset of a day earlier applies, unless only that of a day later gives the local time back.
-- uses: clean_airports, timed_flights
WITH zones AS (
    SELECT iata, if(abs(tz_offset) <= 18, round(tz_offset * 3600), NULL) AS fixed_offset,
        if(tz_database LIKE '%/%' AND tz_database IN (SELECT name FROM pg_timezone_names()),
            tz_database, NULL) AS zone_name
    FROM clean_airports
    QUALIFY count(*) OVER (PARTITION BY iata) = 1
), in_seconds AS (
    SELECT *,
        epoch(timezone(zone_name, departure - INTERVAL 1 DAY)) + 86400 AS by_old_offset,
        epoch(timezone(zone_name, departure + INTERVAL 1 DAY)) - 86400 AS by_new_offset,
        CASE WHEN zone_name IS NULL THEN epoch(departure) - fixed_offset
            WHEN timezone(zone_name, to_timestamp(by_old_offset)) <> departure
                AND timezone(zone_name, to_timestamp(by_new_offset)) = departure THEN by_new_offset
            ELSE by_old_offset END AS leaves,
        leaves + if(abs(crs_elapsed_time) <= 10000, round(crs_elapsed_time * 60), NULL) AS lands,
        leaves + if(abs(flown_dep_delay) <= 10000, round(flown_dep_delay * 60), NULL) AS took_off,
        lands + if(abs(flown_arr_delay) <= 10000, round(flown_arr_delay * 60), NULL) AS landed
    FROM timed_flights LEFT JOIN zones ON iata = origin
)
SELECT flight_date, airline_code, flight_number, origin_code, dest_code,
    make_timestamp(leaves::BIGINT * 1000000) AS sched_dep_utc,
    make_timestamp(lands::BIGINT * 1000000) AS sched_arr_utc,
    make_timestamp(took_off::BIGINT * 1000000) AS actual_dep_utc,
    make_timestamp(landed::BIGINT * 1000000) AS actual_arr_utc
FROM in_seconds
