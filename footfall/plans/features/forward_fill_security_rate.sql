SELECT ap_tag, slot, security_rate AS raw_rate,
    last_value(security_rate IGNORE NULLS) OVER (PARTITION BY ap_tag ORDER BY slot) AS ap_rate,
    last_value(security_rate IGNORE NULLS) OVER (ORDER BY ap_tag, slot) AS table_rate
FROM slots LEFT JOIN security_rates USING (area, slot)
