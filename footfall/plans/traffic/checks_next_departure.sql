SELECT *, date_diff('second', check_ts, scheduled_ts) AS lead_seconds, scheduled_ts::DATE <> check_ts::DATE AS next_day
FROM (
    SELECT passenger_id, flight_id, check_ts, (
        SELECT min(scheduled_ts)
        FROM timed_flights
        WHERE timed_flights.flight_id = timed_checks.flight_id
            AND scheduled_ts >= check_ts AND scheduled_ts < check_ts + INTERVAL 24 HOUR
    ) AS scheduled_ts
    FROM timed_checks
    WHERE check_ts IS NOT NULL
)
