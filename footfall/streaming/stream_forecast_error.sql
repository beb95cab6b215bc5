SELECT area, slot, count(*) AS n_truth, count(rounded_mean) AS n_matched,
    sum((coalesce(rounded_mean, 0) - total / 10) ** 2) AS sse
FROM update_slots LEFT JOIN profile USING (ap_tag, tod)
WHERE slot IN (SELECT slot FROM next_hours)
GROUP BY ALL
