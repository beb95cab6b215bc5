SELECT flight_id, scheduled_ts, gate_id, area
FROM timed_flights LEFT JOIN gates USING (gate_id)
