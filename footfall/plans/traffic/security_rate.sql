SELECT area, slot, security_rate
FROM security_rates
