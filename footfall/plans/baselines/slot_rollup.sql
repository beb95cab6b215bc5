SELECT ap_tag, slot, total / 10 AS passenger_count, n_readings
FROM slots
