SELECT ap_tag, slot_before, slot_after,
    date_diff('minute', strptime(slot_before || '0', '%Y-%m-%d-%H-%M'), strptime(slot_after || '0', '%Y-%m-%d-%H-%M'))
        // 10 - 1 AS missing_slots
FROM (SELECT ap_tag, lag(slot) OVER (PARTITION BY ap_tag ORDER BY slot) AS slot_before, slot AS slot_after FROM slots)
WHERE missing_slots > 0
