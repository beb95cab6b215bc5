WITH lookbacks AS (
    SELECT unnest(generate_series(1, 14))::INTEGER AS lookback_days
), forecasts AS (
    SELECT lookback_days, ap_tag, '2016-09-25-' || tod AS slot,
        round_even(sum(total) * 10 / count(*), 0) / 100 AS forecast
    FROM lookbacks JOIN slots ON day >= DATE '2016-09-25' - lookback_days AND day < DATE '2016-09-25'
    GROUP BY ALL
)
SELECT lookback_days, count(truth) AS n_truth, count(forecast) AS n_matched,
    coalesce(sum((coalesce(forecast, 0) - truth) ** 2), 0) AS sse
FROM lookbacks LEFT JOIN trials ON true LEFT JOIN forecasts USING (lookback_days, ap_tag, slot)
GROUP BY ALL
