SELECT selection, ap_tag, next_hours.slot, count(*) AS n_days,
    round_even(sum(total) * 10 / count(*), 0) / 100 AS passenger_count
FROM (
    SELECT 'without_first_date' AS selection, * FROM slots WHERE day <> DATE '2016-09-10'
    UNION ALL
    SELECT 'without_11th', * FROM slots WHERE dayofmonth(day) <> 11
    UNION ALL
    SELECT 'listed_dates', * FROM slots WHERE day IN (DATE '2016-09-12', DATE '2016-09-13', DATE '2016-09-14')
) JOIN next_hours USING (tod)
GROUP BY ALL
