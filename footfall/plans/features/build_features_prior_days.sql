WITH placed_flights AS (
    SELECT flight_id, day, scheduled_ts, area
    FROM timed_flights AS f JOIN gates ON gates.gate_id = coalesce(string_split(f.gate_id, ',')[2], f.gate_id)
    WHERE area IS NOT NULL AND scheduled_ts IS NOT NULL
), leads AS (
    SELECT area, strftime(scheduled_ts - lead * INTERVAL 1 MINUTE, '%Y-%m-%d-%H-%M')[1:15] AS slot,
        count(*) FILTER (lead = 60) AS flights_60, count(*) FILTER (lead = 50) AS flights_50,
        count(*) FILTER (lead = 40) AS flights_40, count(*) FILTER (lead = 30) AS flights_30,
        count(*) FILTER (lead = 20) AS flights_20, count(*) FILTER (lead = 10) AS flights_10
    FROM (SELECT *, unnest([60, 50, 40, 30, 20, 10]) AS lead FROM placed_flights)
    GROUP BY ALL
), rates AS (
    SELECT area, slot, count(*) / 10 AS rate FROM timed_checks JOIN placed_flights USING (flight_id, day) GROUP BY ALL
)
SELECT ap_tag, slot, is_train, passenger_count, label, coalesce(gate_count, 0) AS gate_count,
    coalesce(avg(passenger_count) FILTER (is_train = 1) OVER earlier_days, 0) AS prior_mean,
    coalesce(flights_60, 0) AS flights_60, coalesce(flights_50, 0) AS flights_50,
    coalesce(flights_40, 0) AS flights_40, coalesce(flights_30, 0) AS flights_30,
    coalesce(flights_20, 0) AS flights_20, coalesce(flights_10, 0) AS flights_10,
    coalesce(last_value(rate IGNORE NULLS) OVER (PARTITION BY ap_tag ORDER BY slot), 0) AS security_rate
FROM stacked_rows
LEFT JOIN gate_counts USING (area)
LEFT JOIN leads USING (area, slot)
LEFT JOIN rates USING (area, slot)
WINDOW earlier_days AS (PARTITION BY ap_tag, tod ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
