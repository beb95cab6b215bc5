SELECT area, day AS reading_date, count(DISTINCT ap_tag) AS n_aps, count(*) AS n_slots,
    count(*) FILTER (n_counts < 10) AS short_slots, count(*) FILTER (n_counts = 10) AS full_slots,
    count(*) FILTER (n_counts > 10) AS over_slots, avg(total) / 10 AS mean_value
FROM slots
GROUP BY ALL
