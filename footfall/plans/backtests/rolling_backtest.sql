WITH truth AS (
    SELECT * FROM slots SEMI JOIN next_hours USING (tod)
), levels AS (
    SELECT cut.ap_tag, cut.day, round_even(sum(past.total) * 10 / nullif(sum(past.n_counts), 0), 0) / 10 AS ap_mean
    FROM (SELECT DISTINCT ap_tag, day FROM truth) AS cut
    JOIN slots AS past ON past.ap_tag = cut.ap_tag AND past.slot < cut.day || '-15-0'
    GROUP BY ALL
), profiles AS (
    SELECT truth.ap_tag, truth.slot, round_even(sum(past.total) * 10 / count(*), 0) / 100 AS tod_mean,
        median(past.total) / 10 AS tod_median
    FROM truth JOIN truth AS past ON past.ap_tag = truth.ap_tag AND past.tod = truth.tod AND past.day < truth.day
    GROUP BY ALL
), forecasts AS (
    SELECT day, total, ap_mean, tod_mean, tod_median
    FROM truth LEFT JOIN levels USING (ap_tag, day) LEFT JOIN profiles USING (ap_tag, slot)
)
SELECT day AS test_date, rule_name, count(*) AS n_truth, count(forecast) AS n_matched,
    sum((coalesce(forecast, 0) - total / 10) ** 2) AS sse
FROM forecasts UNPIVOT INCLUDE NULLS (forecast FOR rule_name IN (ap_mean, tod_mean, tod_median))
GROUP BY ALL
