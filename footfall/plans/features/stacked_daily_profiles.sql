SELECT ap_tag, target || '-' || tod AS slot, count(*) AS n_days, avg(total) / 10 AS profile_mean
FROM slots
JOIN (VALUES (DATE '2016-09-12'), (DATE '2016-09-13'), (DATE '2016-09-14')) AS targets(target)
    ON day >= DATE '2016-09-11' AND day < target
GROUP BY ap_tag, target, tod
