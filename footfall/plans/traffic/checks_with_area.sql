SELECT passenger_id, flight_id, check_ts, slot, gate_id, area
FROM timed_checks LEFT JOIN timed_flights USING (flight_id, day) LEFT JOIN gates USING (gate_id)
