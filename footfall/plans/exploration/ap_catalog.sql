SELECT ap_tag, area, coalesce(gate_count, 0) AS gate_count, n_readings, first_slot, last_slot
FROM (
    SELECT ap_tag, ap_tag[1:2] AS area, count(*) AS n_readings,
        min(time_stamp[1:15]) FILTER (ts IS NOT NULL) AS first_slot,
        max(time_stamp[1:15]) FILTER (ts IS NOT NULL) AS last_slot
    FROM timed_readings
    WHERE ap_tag <> ''
    GROUP BY ALL
) LEFT JOIN gate_counts USING (area)
