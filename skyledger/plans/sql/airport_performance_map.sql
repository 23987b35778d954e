-- uses: airport_monthly_performance
SELECT year_month, origin_code, origin_city, origin_state, origin_lat, origin_lon,
    total_departures, avg_dep_delay_min, delay_rate_pct, cancellation_rate_pct
FROM airport_monthly_performance
WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL
