WITH problems(table_name, problem, n_rows) AS (
    SELECT 'wifi_readings', 'no_tag', count(*) FROM wifi_readings WHERE coalesce(ap_tag, '') = ''
    UNION ALL SELECT 'wifi_readings', 'bad_time', count(*) FROM timed_readings WHERE ts IS NULL
    UNION ALL SELECT 'wifi_readings', 'null_count', count(*) FROM wifi_readings WHERE passenger_count IS NULL
    UNION ALL SELECT 'wifi_readings', 'negative_count', count(*) FROM wifi_readings WHERE passenger_count < 0
    UNION ALL SELECT 'flights', 'bad_time', count(*) FROM timed_flights WHERE scheduled_ts IS NULL
    UNION ALL SELECT 'flights', 'unknown_gate', count(*) FROM flights ANTI JOIN gates USING (gate_id)
    UNION ALL SELECT 'security_checks', 'bad_time', count(*) FROM timed_checks WHERE check_ts IS NULL
    UNION ALL SELECT 'security_checks', 'unknown_flight', count(*)
        FROM security_checks ANTI JOIN flights USING (flight_id)
    UNION ALL SELECT 'gates', 'null_area', count(*) FROM gates WHERE area IS NULL
    UNION ALL SELECT 'gates', 'shared_id', count(*)
        FROM gates WHERE gate_id IN (SELECT gate_id FROM gates GROUP BY gate_id HAVING count(*) > 1)
), sizes(table_name, table_rows, distinct_rows) AS (
    SELECT 'wifi_readings', count(*), count(DISTINCT (ap_tag, passenger_count, time_stamp)) FROM wifi_readings
    UNION ALL SELECT 'flights', count(*), count(DISTINCT (flight_id, scheduled_time, actual_time, gate_id)) FROM flights
    UNION ALL SELECT 'security_checks', count(*), count(DISTINCT (passenger_id, security_time, flight_id))
        FROM security_checks
    UNION ALL SELECT 'gates', count(*), count(DISTINCT (gate_id, area)) FROM gates
)
SELECT table_name, problem, n_rows, table_rows FROM problems JOIN sizes USING (table_name)
UNION ALL
SELECT table_name, 'repeated_row', table_rows - distinct_rows, table_rows FROM sizes
