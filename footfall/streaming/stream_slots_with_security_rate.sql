SELECT ap_tag, slot, total / 10 AS passenger_count, security_rate
FROM slots LEFT JOIN security_rates USING (area, slot)
