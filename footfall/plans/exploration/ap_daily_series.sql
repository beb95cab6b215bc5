SELECT ap_tag, day AS reading_date, sum(n)::BIGINT AS n_readings,
    list({minute_of_day: minute_of_day, low: low, high: high} ORDER BY minute_of_day) AS points
FROM (
    SELECT ap_tag, day, (hour(ts) * 60 + minute(ts))::INTEGER AS minute_of_day, count(*) AS n,
        min(passenger_count) AS low, max(passenger_count) AS high
    FROM usable_readings
    GROUP BY ALL
)
GROUP BY ALL
