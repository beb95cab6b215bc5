SELECT flight_id, check_ts,
    row_number() OVER (PARTITION BY flight_id, check_ts ORDER BY passenger_id NULLS LAST) - 1 AS seq_no, passenger_id
FROM timed_checks
WHERE flight_id IS NOT NULL AND check_ts IS NOT NULL
