SELECT area, rule_name, count(*) AS n_truth, sum(error * error)::DOUBLE AS sse, avg(abs(error))::DOUBLE AS mae,
    sum(error * error) = min(sum(error * error)) OVER (PARTITION BY area) AS is_best
FROM rule_errors
GROUP BY area, rule_name
