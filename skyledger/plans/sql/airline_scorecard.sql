-- uses: airline_monthly_kpis
SELECT year_month, airline_code, total_flights, on_time_pct, delay_rate_pct,
    cancellation_rate_pct, p95_arr_delay, monthly_rank
FROM airline_monthly_kpis
