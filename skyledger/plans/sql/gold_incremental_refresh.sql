-- uses: silver_upsert
SELECT 'airline_monthly_kpis' AS table_name, year_month AS period,
    bool_or(merge_action <> 'KEPT') AS rebuilt, count(DISTINCT [airline_code]) AS row_count,
    count(*) AS flights_covered
FROM silver_upsert
GROUP BY year_month
UNION ALL
SELECT 'route_annual_performance', flight_year::VARCHAR, bool_or(merge_action <> 'KEPT'),
    count(DISTINCT if(origin_code < dest_code, [origin_code, dest_code], [dest_code, origin_code])),
    count(*)
FROM silver_upsert
GROUP BY flight_year
UNION ALL
SELECT 'airport_monthly_performance', year_month, bool_or(merge_action <> 'KEPT'),
    count(DISTINCT (origin_code, origin_city, origin_state, origin_lat, origin_lon)), count(*)
FROM silver_upsert
GROUP BY year_month
UNION ALL
SELECT 'delay_cause_analysis', year_month, bool_or(merge_action <> 'KEPT'),
    count(DISTINCT [airline_code]) FILTER (NOT is_cancelled AND arr_delay > 0),
    count(*) FILTER (NOT is_cancelled AND arr_delay > 0) AS delayed_flights
FROM silver_upsert
GROUP BY year_month
HAVING delayed_flights > 0
