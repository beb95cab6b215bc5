WITH best AS (
    SELECT ap_tag, rule_name AS best_rule
    FROM (SELECT ap_tag, rule_name, sum(error * error) AS sse FROM rule_errors GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY ap_tag ORDER BY sse, list_position(['tod_mean', 'tod_median', 'ap_mean'], rule_name)
    ) = 1
), levels AS (
    SELECT ap_tag, round_even(sum(passenger_count) * 10 / count(passenger_count), 0) / 10 AS ap_mean
    FROM usable_readings
    GROUP BY ALL
), forecasts AS (
    SELECT ap_mean AS passenger_count, ap_tag, slot, 'ap_mean' AS rule_name FROM levels, next_hours
    UNION ALL
    SELECT rounded_mean, ap_tag, slot, 'tod_mean' FROM profile JOIN next_hours USING (tod)
    UNION ALL
    SELECT tod_median, ap_tag, slot, 'tod_median' FROM profile JOIN next_hours USING (tod)
)
SELECT passenger_count, ap_tag, slot, rule_name
FROM forecasts LEFT JOIN best USING (ap_tag)
WHERE rule_name = coalesce(best_rule, 'tod_mean') AND passenger_count IS NOT NULL
