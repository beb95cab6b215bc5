SELECT ap_tag, tod, count(*) AS n_days, list({slot: slot, passenger_count: total / 10} ORDER BY slot) AS points
FROM slots
GROUP BY ALL
