SELECT count(*) AS n_truth, count(forecast) AS n_matched, coalesce(sum(error * error), 0)::DOUBLE AS sse
FROM rule_errors
WHERE rule_name = 'tod_mean'
