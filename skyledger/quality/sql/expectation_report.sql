-- uses: rule_verdicts
SELECT rule,
    (SELECT count(*) FROM rule_verdicts WHERE NOT list_contains(broken, rule)) AS passed,
    (SELECT count(*) FROM rule_verdicts WHERE list_contains(broken, rule)) AS failed
FROM unnest(['valid_flight_date', 'valid_airline', 'valid_origin', 'valid_dest', 'origin_ne_dest',
    'valid_distance']) AS rules(rule)
