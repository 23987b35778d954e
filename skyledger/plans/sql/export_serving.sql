-- uses: full_refresh, airline_scorecard, delay_trend_monthly, airport_performance_map
SELECT unnest(['staging', 'analytics']) AS layer, table_name AS object_name, row_count
FROM full_refresh
WHERE quality = 'gold'
UNION ALL
SELECT 'reporting', 'vw_airline_scorecard', count(*) FROM airline_scorecard
UNION ALL
SELECT 'reporting', 'vw_delay_trend_monthly', count(*) FROM delay_trend_monthly
UNION ALL
SELECT 'reporting', 'vw_airport_performance_map', count(*) FROM airport_performance_map
