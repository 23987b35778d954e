-- uses: silver_flights
SELECT * EXCLUDE (minutes, shares),
    shares[1] AS carrier_pct, shares[2] AS weather_pct, shares[3] AS nas_pct,
    shares[4] AS security_pct, shares[5] AS late_aircraft_pct,
    ['CARRIER', 'WEATHER', 'NAS', 'SECURITY', 'LATE_AIRCRAFT'][
        if(list_max(shares) IS NULL, 5, list_position(shares, list_max(shares)))
    ] AS primary_cause
FROM (
    SELECT *,
        [carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
            late_aircraft_delay_min] AS minutes,
        coalesce(list_sum(minutes), 0) AS total_cause_min,
        [floor(part * 10000 / nullif(total_cause_min, 0) + 0.5) / 100 FOR part IN minutes] AS shares
    FROM (
        SELECT year_month, flight_year, flight_month, airline_code, count(*) AS delayed_flights,
            sum(carrier_delay) AS carrier_delay_min, sum(weather_delay) AS weather_delay_min,
            sum(nas_delay) AS nas_delay_min, sum(security_delay) AS security_delay_min,
            sum(late_aircraft_delay) AS late_aircraft_delay_min, sum(arr_delay) AS total_delay_min
        FROM silver_flights
        WHERE NOT is_cancelled AND arr_delay > 0
        GROUP BY ALL
    )
)
