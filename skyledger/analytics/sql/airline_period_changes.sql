-- uses: airline_monthly_kpis
WITH months AS (
    SELECT *, flight_year * 12 + flight_month AS month
    FROM airline_monthly_kpis
    WHERE year_month IS NOT NULL AND airline_code IS NOT NULL
)
SELECT m.year_month, m.airline_code, m.on_time_pct, m.monthly_rank,
    last_month.on_time_pct AS prev_month_pct, last_month.monthly_rank AS prev_month_rank,
    last_year.on_time_pct AS prev_year_pct, sum(ytd.total_flights)::BIGINT AS ytd_flights,
    (20000 * sum(ytd.early_flights + ytd.on_time_flights) + sum(ytd.total_flights))
        // (2 * sum(ytd.total_flights)) / 100 AS ytd_on_time_pct
FROM months m
LEFT JOIN months last_month
    ON last_month.airline_code = m.airline_code AND last_month.month = m.month - 1
LEFT JOIN months last_year
    ON last_year.airline_code = m.airline_code AND last_year.month = m.month - 12
JOIN months ytd
    ON ytd.airline_code = m.airline_code AND ytd.flight_year = m.flight_year
    AND ytd.month <= m.month
GROUP BY ALL
