SELECT area, strftime(actual_ts - lead * INTERVAL 1 MINUTE, '%Y-%m-%d-%H-%M')[1:15] AS slot,
    count(*) FILTER (lead = 60) AS flights_60, count(*) FILTER (lead = 50) AS flights_50,
    count(*) FILTER (lead = 40) AS flights_40, count(*) FILTER (lead = 30) AS flights_30,
    count(*) FILTER (lead = 20) AS flights_20, count(*) FILTER (lead = 10) AS flights_10
FROM (
    SELECT area, actual_ts, unnest([60, 50, 40, 30, 20, 10]) AS lead
    FROM timed_flights JOIN gates ON gates.gate_id = string_split(timed_flights.gate_id, ',')[-1]
)
WHERE area IS NOT NULL AND actual_ts IS NOT NULL
GROUP BY ALL
