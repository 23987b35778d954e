-- The reports with trimmed codes, outcomes, and scheduled times as local timestamps.
-- uses: every_report
SELECT *, trim(origin_code, ' ') AS origin, trim(dest_code, ' ') AS dest,
    NOT is_cancelled AND arr_delay > 15 AS is_late,
    CASE WHEN NOT is_cancelled THEN arr_delay END AS flown_arr_delay,
    CASE WHEN NOT is_cancelled THEN dep_delay END AS flown_dep_delay,
    CASE WHEN crs_dep_min BETWEEN 0 AND 1440
        THEN flight_date + to_minutes(crs_dep_min) END AS departure,
    CASE WHEN crs_dep_min BETWEEN 0 AND 1440 AND crs_arr_min BETWEEN 0 AND 1440
        THEN flight_date + (crs_arr_min < crs_dep_min - 120)::INT + to_minutes(crs_arr_min)
    END AS arrival
FROM every_report
WHERE NOT is_update
