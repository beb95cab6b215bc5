SELECT own.ap_tag, own.slot, own.total / 10 AS passenger_count, count(past.total) AS n_prior,
    coalesce(avg(past.total) / 10, 0) AS prior_mean
FROM slots AS own LEFT JOIN slots AS past ON past.ap_tag = own.ap_tag AND past.tod = own.tod AND past.day < own.day
GROUP BY ALL
