SELECT ap_tag, slot, truth::DOUBLE AS truth, coalesce(forecast, 0)::DOUBLE AS forecast,
    rule_errors.forecast IS NOT NULL AS has_forecast, (error * error)::DOUBLE AS squared_error,
    rank() OVER (ORDER BY abs(error) DESC) AS error_rank
FROM rule_errors
WHERE rule_name = 'tod_mean'
