-- uses: rule_verdicts
SELECT flight_date, airline_code, flight_number, origin_code, dest_code, distance, source_file,
    array_to_string(broken, ',') AS failed_rules
FROM rule_verdicts
WHERE len(broken) > 0
