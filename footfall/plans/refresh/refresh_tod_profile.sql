SELECT ap_tag, '2016-09-26-' || tod AS slot, count(*) AS n_days,
    round_even(sum(total) * 10 / count(*), 0) / 100 AS passenger_count, any_value(rounded_mean) AS old_count
FROM merged_slots LEFT JOIN profile USING (ap_tag, tod)
WHERE tod IN (SELECT tod FROM next_hours)
GROUP BY ap_tag, tod
