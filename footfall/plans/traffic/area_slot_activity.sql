WITH crowds AS (
    SELECT area, slot, count(*) AS n_aps, sum(total) / 10 AS passenger_count FROM slots GROUP BY ALL
), schedule AS (
    SELECT area, strftime(scheduled_ts, '%Y-%m-%d-%H-%M')[1:15] AS slot, count(*) AS departures
    FROM timed_flights JOIN gates USING (gate_id)
    WHERE area IS NOT NULL AND scheduled_ts IS NOT NULL
    GROUP BY ALL
)
SELECT area, slot, coalesce(n_aps, 0) AS n_aps, passenger_count, coalesce(departures, 0) AS departures,
    coalesce(security_rate, 0) AS security_rate
FROM crowds FULL JOIN schedule USING (area, slot) FULL JOIN security_rates USING (area, slot)
