-- uses: airline_monthly_kpis, route_annual_performance, airport_monthly_performance
-- uses: delay_cause_analysis
SELECT 'bronze_flights' AS table_name, 'bronze' AS quality, count(*) AS row_count,
    count(*) AS flights_covered
FROM flight_reports
UNION ALL
SELECT 'silver_flights', 'silver', count(*), count(*) FROM silver_flights
UNION ALL
SELECT 'airline_monthly_kpis', 'gold', count(*), coalesce(sum(total_flights), 0)::BIGINT
FROM airline_monthly_kpis
UNION ALL
SELECT 'route_annual_performance', 'gold', count(*), coalesce(sum(total_flights), 0)::BIGINT
FROM route_annual_performance
UNION ALL
SELECT 'airport_monthly_performance', 'gold', count(*), coalesce(sum(total_departures), 0)::BIGINT
FROM airport_monthly_performance
UNION ALL
SELECT 'delay_cause_analysis', 'gold', count(*), coalesce(sum(delayed_flights), 0)::BIGINT
FROM delay_cause_analysis
