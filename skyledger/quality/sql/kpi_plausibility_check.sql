-- uses: silver_outcomes, cause_minutes
SELECT metric, observed, low::DOUBLE AS low, high::DOUBLE AS high,
    coalesce(observed BETWEEN low AND high, false) AS plausible
FROM (
    SELECT 'on_time_pct', 100 * sum(within_15) / count(*), 75, 80 FROM silver_outcomes
    UNION ALL
    SELECT 'avg_arr_delay_min', avg(flown_arr_delay), 12, 16 FROM silver_outcomes
    UNION ALL
    SELECT 'cancellation_rate_pct', 100 * sum(cancelled) / count(*), 2.5, 4 FROM silver_outcomes
    UNION ALL
    SELECT 'late_aircraft_pct', 100 * minutes[5] / nullif(list_sum(minutes), 0), 35, 40
    FROM cause_minutes
) AS figures(metric, observed, low, high)
