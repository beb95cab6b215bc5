SELECT ap_tag, slot, dense_rank() OVER (ORDER BY first_slot, ap_tag) - 1 AS ap_code,
    (slot[9:10] || slot[12:13] || slot[15])::BIGINT AS slot_number
FROM (SELECT ap_tag, slot, min(slot) OVER (PARTITION BY ap_tag) AS first_slot FROM slots)
