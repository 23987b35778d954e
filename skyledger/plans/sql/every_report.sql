-- The reports and the updates, typed and flagged. The newest report has the lowest recency.
SELECT
    reporting_airline AS airline_code, iata_code_reporting_airline AS iata_code, tail_number,
    flight_number_reporting_airline AS flight_number,
    origin AS origin_code, origincityname AS origin_city, originstate AS origin_state,
    dest AS dest_code, destcityname AS dest_city, deststate AS dest_state,
    depdelay AS dep_delay, depdelayminutes AS dep_delay_min,
    arrdelay AS arr_delay, arrdelayminutes AS arr_delay_min,
    cancellationcode AS cancellation_code,
    crselapsedtime AS crs_elapsed_time, actualelapsedtime AS actual_elapsed_time,
    airtime AS air_time, flights, distance, distancegroup AS distance_group,
    carrierdelay AS carrier_delay, weatherdelay AS weather_delay, nasdelay AS nas_delay,
    securitydelay AS security_delay, lateaircraftdelay AS late_aircraft_delay,
    file_name AS source_file, make_timestamp(epoch_us(landed_at)) AS ingestion_time,
    CASE WHEN length(flightdate) = 10 AND try_cast(flightdate AS DATE)::VARCHAR = flightdate
        THEN try_cast(flightdate AS DATE) END AS flight_date,
    year(flight_date)::INT AS flight_year,
    month(flight_date)::INT AS flight_month,
    (dayofweek(flight_date) + 1)::INT AS flight_day_of_week,
    strftime(flight_date, '%Y-%m') AS year_month,
    try_cast(crsdeptime // 100 * 60 + crsdeptime % 100 AS INT) AS crs_dep_min,
    try_cast(crsarrtime // 100 * 60 + crsarrtime % 100 AS INT) AS crs_arr_min,
    cancelled <> 0 AS is_cancelled,
    diverted <> 0 AS is_diverted,
    depdel15 <> 0 AS is_dep_del15,
    arrdelay > 15 AS is_arr_del15,
    CASE WHEN is_cancelled THEN 'CANCELLED' WHEN arrdelay < 0 THEN 'EARLY'
        WHEN arrdelay = 0 THEN 'ON_TIME' WHEN arrdelay <= 15 THEN 'MINOR_DELAY'
        WHEN arrdelay <= 60 THEN 'MAJOR_DELAY' ELSE 'SEVERE_DELAY' END AS delay_bucket,
    coalesce(NOT is_cancelled AND arrdelay > 0 AND abs(coalesce(list_sum(
        [carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]
    ), 0) - arrdelay) > 5, false) AS dq_delay_cause_mismatch,
    coalesce(is_cancelled = (cancellationcode IS NULL), false) AS dq_cancel_code_mismatch,
    is_update,
    row_number() OVER (ORDER BY
        landed_at DESC, file_name DESC, flightdate DESC, reporting_airline DESC,
        iata_code_reporting_airline DESC, tail_number DESC, flight_number_reporting_airline DESC,
        origin DESC, origincityname DESC, originstate DESC, dest DESC, destcityname DESC,
        deststate DESC, crsdeptime DESC, deptime DESC, depdelay DESC, depdelayminutes DESC,
        depdel15 DESC, departuredelaygroups DESC, crsarrtime DESC, arrtime DESC, arrdelay DESC,
        arrdelayminutes DESC, arrivaldelaygroups DESC, cancelled DESC, cancellationcode DESC,
        diverted DESC, crselapsedtime DESC, actualelapsedtime DESC, airtime DESC, flights DESC,
        distance DESC, distancegroup DESC, carrierdelay DESC, weatherdelay DESC, nasdelay DESC,
        securitydelay DESC, lateaircraftdelay DESC
    ) AS recency
FROM (
    SELECT *, false AS is_update FROM flight_reports
    UNION ALL
    SELECT *, true FROM flight_updates
)
