SELECT run_id, rule_name, ap_mean AS passenger_count, ap_tag, slot
FROM run_steps, ap_means
WHERE rule_name = 'ap_mean'
UNION ALL
SELECT run_id, rule_name, if(rule_name = 'tod_mean', rounded_mean, tod_median), ap_tag, slot
FROM run_steps JOIN profile USING (tod)
WHERE rule_name IN ('tod_mean', 'tod_median')
