SELECT ap_tag, slot, is_train, passenger_count, label, gate_count, tod_mean,
    flights_60, flights_50, flights_40, flights_30, flights_20, flights_10, security_rate
FROM features
