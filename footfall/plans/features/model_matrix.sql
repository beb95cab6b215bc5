SELECT ap_tag, slot, if(is_train = 1, 'train', 'score') AS row_role,
    [
        dense_rank() OVER (ORDER BY ap_tag) - 1, dense_rank() OVER (ORDER BY slot) - 1, gate_count, tod_mean,
        flights_60, flights_50, flights_40, flights_30, flights_20, flights_10, coalesce(security_rate, 0)
    ]::DOUBLE[] AS features,
    if(is_train = 1, label, NULL) AS label
FROM features
QUALIFY is_train = 0 OR passenger_count > -1
