WITH flight_days AS (
    SELECT flight_id, day, count(area) AS n_pairs
    FROM timed_flights LEFT JOIN gates USING (gate_id)
    GROUP BY ALL
), outcomes AS (
    SELECT day AS check_date, coalesce(n_pairs, 0) AS n_counted,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM flights WHERE flights.flight_id = timed_checks.flight_id)
                THEN 'unknown_flight'
            WHEN n_pairs IS NULL THEN 'other_day'
            WHEN n_pairs = 0 THEN 'no_area'
            WHEN n_pairs = 1 THEN 'once'
            ELSE 'multiplied'
        END AS outcome
    FROM timed_checks LEFT JOIN flight_days USING (flight_id, day)
    WHERE check_ts IS NOT NULL
)
SELECT check_date, outcome, count(*) AS n_checks, sum(n_counted)::BIGINT AS n_counted
FROM outcomes
GROUP BY ALL
