-- uses: silver_outcomes
SELECT flight_year, concat_ws('→', ends[1], ends[2]) AS route_key,
    ends[1] AS route_origin, ends[2] AS route_dest,
    count(*) AS total_flights, sum(cancelled)::BIGINT AS cancelled_flights,
    avg(flown_arr_delay) AS avg_arr_delay_min,
    quantile_disc(flown_arr_delay, 0.95) AS p95_arr_delay,
    avg(distance) AS avg_distance_miles,
    (20000 * sum(late) + count(*)) // (2 * count(*)) / 100 AS delay_rate_pct,
    (20000 * sum(cancelled) + count(*)) // (2 * count(*)) / 100 AS cancellation_rate_pct
FROM (
    SELECT *,
        if(origin_code < dest_code, [origin_code, dest_code], [dest_code, origin_code]) AS ends
    FROM silver_outcomes
)
GROUP BY flight_year, ends
