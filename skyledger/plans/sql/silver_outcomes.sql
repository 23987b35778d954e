-- Silver with 0/1 outcomes and the delays of flown rows. Statements that publish a percentage
-- round it in whole numbers, as (20000 * part + whole) // (2 * whole) / 100, to be exact at ties.
-- uses: silver_flights
SELECT *,
    (is_cancelled IS TRUE)::INT AS cancelled,
    ((NOT is_cancelled AND arr_delay > 15) IS TRUE)::INT AS late,
    ((NOT is_cancelled AND arr_delay <= 15) IS TRUE)::INT AS within_15,
    (delay_bucket IN ('EARLY', 'ON_TIME'))::INT AS punctual,
    CASE WHEN NOT is_cancelled THEN arr_delay END AS flown_arr_delay,
    CASE WHEN NOT is_cancelled THEN dep_delay END AS flown_dep_delay
FROM silver_flights
