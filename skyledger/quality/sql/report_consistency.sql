SELECT folder_year, folder_month, rule,
    count(*) FILTER (contradicts IS NOT TRUE) AS passed, count(*) FILTER (contradicts) AS failed
FROM (
    SELECT folder_year, folder_month,
        unnest(['departure_clock', 'arrival_clock', 'departure_floor', 'arrival_floor',
            'late_departure_flag', 'elapsed_time', 'air_time']) AS rule,
        unnest([
            least(departure_error, 1440 - departure_error) > 1,
            least(arrival_error, 1440 - arrival_error) > 1,
            depdelay IS NOT NULL AND depdelayminutes <> greatest(depdelay, 0),
            arrdelay IS NOT NULL AND arrdelayminutes <> greatest(arrdelay, 0),
            (depdel15 = 0) = (depdelay >= 15),
            abs(actualelapsedtime - crselapsedtime - (arrdelay - depdelay)) > 1,
            airtime > actualelapsedtime
        ]) AS contradicts
    FROM (
        SELECT *, try_cast(trunc(deptime) AS INT) AS left_at,
            try_cast(trunc(arrtime) AS INT) AS came_at,
            abs(left_at // 100 * 60 + left_at % 100 - depdelay
                - try_cast(crsdeptime // 100 * 60 + crsdeptime % 100 AS INT)) % 1440
                AS departure_error,
            abs(came_at // 100 * 60 + came_at % 100 - arrdelay
                - try_cast(crsarrtime // 100 * 60 + crsarrtime % 100 AS INT)) % 1440
                AS arrival_error
        FROM flight_reports
    )
)
GROUP BY ALL
