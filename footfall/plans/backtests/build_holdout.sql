SELECT total / 10 AS passenger_count, ap_tag, slot
FROM slots
WHERE slot[1:13] IN ('2016-09-25-12', '2016-09-25-13', '2016-09-25-14')
