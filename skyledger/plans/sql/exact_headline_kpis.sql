-- The headline figures but the percentile, which is an estimate once there are 5000 delays.
-- uses: silver_outcomes, cause_minutes
SELECT count(*) AS total_flights,
    (20000 * sum(within_15) + count(*)) // (2 * count(*)) / 100 AS on_time_pct,
    avg(flown_arr_delay) AS avg_arr_delay_min,
    (20000 * sum(cancelled) + count(*)) // (2 * count(*)) / 100 AS cancellation_rate_pct,
    (
        SELECT ['CARRIER', 'WEATHER', 'NAS', 'SECURITY', 'LATE_AIRCRAFT'][
            list_position(minutes, list_max(minutes))]
        FROM cause_minutes WHERE list_sum(minutes) <> 0
    ) AS top_cause,
    (
        SELECT floor(list_max(minutes) * 10000 / list_sum(minutes) + 0.5) / 100
        FROM cause_minutes WHERE list_sum(minutes) <> 0
    ) AS top_cause_pct
FROM silver_outcomes
