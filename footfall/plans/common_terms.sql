-- Terms that the jobs' SQL statements share. A slot's value is a tenth of its total.
WITH timed_readings AS (
    SELECT *,
        CASE WHEN regexp_matches(time_stamp, '^\d{4}-\d\d-\d\d-([01]\d|2[0-3])-[0-5]\d') AND time_stamp >= '0001'
            THEN try_strptime(time_stamp[1:16], '%Y-%m-%d-%H-%M') END AS ts
    FROM wifi_readings
), usable_readings AS (
    SELECT *, time_stamp[1:15] AS slot, time_stamp[12:15] AS tod, ts::DATE AS day, ap_tag[1:2] AS area
    FROM timed_readings
    WHERE ap_tag <> '' AND ts IS NOT NULL
), usable_updates AS (
    SELECT *, time_stamp[1:15] AS slot, time_stamp[12:15] AS tod, ap_tag[1:2] AS area
    FROM wifi_updates
    WHERE ap_tag <> '' AND regexp_matches(time_stamp, '^\d{4}-\d\d-\d\d-([01]\d|2[0-3])-[0-5]\d')
        AND time_stamp >= '0001' AND try_strptime(time_stamp[1:16], '%Y-%m-%d-%H-%M') IS NOT NULL
), slots AS (
    SELECT ap_tag, slot, tod, day, area, coalesce(sum(passenger_count), 0)::BIGINT AS total,
        count(*) AS n_readings, count(passenger_count) AS n_counts
    FROM usable_readings
    GROUP BY ALL
), update_slots AS (
    SELECT ap_tag, slot, tod, area, coalesce(sum(passenger_count), 0)::BIGINT AS total
    FROM usable_updates
    GROUP BY ALL
), profile AS (
    SELECT ap_tag, tod, count(*) AS n_days, avg(total) / 10 AS tod_mean, median(total) / 10 AS tod_median,
        round_even(sum(total) * 10 / count(*), 0) / 100 AS rounded_mean
    FROM slots
    GROUP BY ALL
), ap_means AS (
    SELECT ap_tag, round_even(sum(passenger_count) * 10 / count(passenger_count), 0) / 10 AS ap_mean
    FROM wifi_readings
    WHERE ap_tag <> ''
    GROUP BY ALL
),

-- The next three hours, the three held out before them, and requested horizons.
next_hours AS (
    SELECT strftime(ts, '%Y-%m-%d-%H-%M')[1:15] AS slot, slot[12:15] AS tod
    FROM generate_series(TIMESTAMP '2016-09-25 15:00', TIMESTAMP '2016-09-25 17:50', INTERVAL 10 MINUTE) AS steps(ts)
), held_out_hours AS (
    SELECT strftime(ts, '%Y-%m-%d-%H-%M')[1:15] AS slot, slot[12:15] AS tod
    FROM generate_series(TIMESTAMP '2016-09-25 12:00', TIMESTAMP '2016-09-25 14:50', INTERVAL 10 MINUTE) AS steps(ts)
), run_times AS (
    SELECT run_id, rule_name,
        try_strptime(start_time, '%Y%m%d%H%M%S') AS start_ts, try_strptime(end_time, '%Y%m%d%H%M%S') AS end_ts
    FROM forecast_runs
    WHERE strftime(start_ts, '%Y%m%d%H%M%S') = start_time AND strftime(end_ts, '%Y%m%d%H%M%S') = end_time
        AND start_time >= '0001' AND start_ts <= end_ts
), run_steps AS (
    SELECT run_id, rule_name, step_no::INTEGER AS step_no,
        strftime(start_ts + step_no * INTERVAL 10 MINUTE, '%Y-%m-%d-%H-%M')[1:15] AS slot, slot[12:15] AS tod
    FROM (SELECT *, unnest(generate_series(0, date_diff('second', start_ts, end_ts) // 600)) AS step_no FROM run_times)
),

-- Each held-out slot with what the three rules forecast for it from the other slots.
history AS (
    SELECT * FROM slots ANTI JOIN held_out_hours USING (slot)
), trials AS (
    SELECT ap_tag, slot, area, (total / 10)::DECIMAL(18, 2) AS truth, ap_mean::DECIMAL(18, 2) AS ap_mean,
        tod_mean::DECIMAL(18, 2) AS tod_mean, tod_median::DECIMAL(18, 2) AS tod_median
    FROM (SELECT * FROM slots SEMI JOIN held_out_hours USING (slot))
    LEFT JOIN (
        SELECT ap_tag, round_even(sum(total) * 10 / nullif(sum(n_counts), 0), 0) / 10 AS ap_mean
        FROM history
        GROUP BY ALL
    ) USING (ap_tag)
    LEFT JOIN (
        SELECT ap_tag, tod, round_even(sum(total) * 10 / count(*), 0) / 100 AS tod_mean,
            median(total) / 10 AS tod_median
        FROM history
        GROUP BY ALL
    ) USING (ap_tag, tod)
), rule_errors AS (
    SELECT *, (coalesce(forecast, 0) - truth)::DECIMAL(19, 2) AS error
    FROM trials UNPIVOT INCLUDE NULLS (forecast FOR rule_name IN (ap_mean, tod_mean, tod_median))
),

-- The readings after the next delivery.
merged_readings AS (
    SELECT ap_tag, passenger_count, time_stamp, 'kept' AS origin
    FROM usable_readings ANTI JOIN usable_updates USING (ap_tag, time_stamp)
    UNION ALL
    SELECT ap_tag, passenger_count, time_stamp, 'replaced'
    FROM usable_updates SEMI JOIN usable_readings USING (ap_tag, time_stamp)
    UNION ALL
    SELECT ap_tag, passenger_count, time_stamp, 'added'
    FROM usable_updates ANTI JOIN usable_readings USING (ap_tag, time_stamp)
), merged_slots AS (
    SELECT ap_tag, time_stamp[1:15] AS slot, time_stamp[12:15] AS tod,
        coalesce(sum(passenger_count), 0)::BIGINT AS total
    FROM merged_readings
    GROUP BY ALL
),

-- Flights and checks in local time, and their counts by area and slot.
timed_flights AS (
    SELECT *,
        CASE WHEN regexp_full_match(scheduled_time, '\d{4}/\d\d?/\d\d? ([01]?\d|2[0-3])(:[0-5]?\d){2}')
                AND scheduled_time >= '0001'
            THEN try_strptime(scheduled_time, '%Y/%m/%d %H:%M:%S') + INTERVAL 8 HOUR END AS scheduled_ts,
        CASE WHEN regexp_full_match(actual_time, '\d{4}/\d\d?/\d\d? ([01]?\d|2[0-3])(:[0-5]?\d){2}')
                AND actual_time >= '0001'
            THEN try_strptime(actual_time, '%Y/%m/%d %H:%M:%S') + INTERVAL 8 HOUR END AS actual_ts,
        scheduled_ts::DATE AS day
    FROM flights
), timed_checks AS (
    SELECT *,
        CASE WHEN regexp_full_match(security_time, '\d{4}(-\d\d?-|/\d\d?/)\d\d? ([01]?\d|2[0-3])(:[0-5]?\d){1,2}')
                AND security_time >= '0001'
            THEN try_strptime(replace(security_time, '/', '-'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
        END AS check_ts,
        check_ts::DATE AS day,
        strftime(check_ts, '%Y-%m-%d-%H-%M')[1:15] AS slot
    FROM security_checks
), lead_counts AS (
    SELECT area, strftime(scheduled_ts - lead * INTERVAL 1 MINUTE, '%Y-%m-%d-%H-%M')[1:15] AS slot,
        count(*) FILTER (lead = 60) AS flights_60, count(*) FILTER (lead = 50) AS flights_50,
        count(*) FILTER (lead = 40) AS flights_40, count(*) FILTER (lead = 30) AS flights_30,
        count(*) FILTER (lead = 20) AS flights_20, count(*) FILTER (lead = 10) AS flights_10
    FROM (SELECT *, unnest([60, 50, 40, 30, 20, 10]) AS lead FROM timed_flights JOIN gates USING (gate_id))
    WHERE area IS NOT NULL AND scheduled_ts IS NOT NULL
    GROUP BY ALL
), security_rates AS (
    SELECT area, slot, count(*) / 10 AS security_rate
    FROM timed_checks JOIN timed_flights USING (flight_id, day) JOIN gates USING (gate_id)
    WHERE area IS NOT NULL
    GROUP BY ALL
), gate_counts AS (
    SELECT area, count(gate_id) AS gate_count FROM gates WHERE area IS NOT NULL GROUP BY ALL
),

-- The training slots stacked on the grid of the held-out hours, and the standard features of those rows.
training_slots AS (
    SELECT * FROM history WHERE day <> DATE '2016-09-10'
), stacked_rows AS (
    SELECT ap_tag, slot, tod, area, 1 AS is_train, total / 10 AS passenger_count,
        CASE WHEN total > -10 THEN ln(1 + total / 10) END AS label
    FROM training_slots
    UNION ALL
    SELECT ap_tag, slot, tod, area, 0, 0, 0
    FROM (SELECT DISTINCT ap_tag, area FROM training_slots), held_out_hours
), features AS (
    SELECT ap_tag, slot, is_train, passenger_count, label, coalesce(gate_count, 0) AS gate_count,
        coalesce(avg(passenger_count) FILTER (is_train = 1) OVER (PARTITION BY ap_tag, tod), 0) AS tod_mean,
        coalesce(flights_60, 0) AS flights_60, coalesce(flights_50, 0) AS flights_50,
        coalesce(flights_40, 0) AS flights_40, coalesce(flights_30, 0) AS flights_30,
        coalesce(flights_20, 0) AS flights_20, coalesce(flights_10, 0) AS flights_10,
        last_value(security_rate IGNORE NULLS) OVER (ORDER BY is_train DESC, ap_tag, slot) AS security_rate
    FROM stacked_rows
    LEFT JOIN gate_counts USING (area)
    LEFT JOIN lead_counts USING (area, slot)
    LEFT JOIN security_rates USING (area, slot)
)
