SELECT own.ap_tag, own.slot, own.total / 10 AS passenger_count, coalesce(past.total / 10, 0) AS previous_value,
    past.total IS NOT NULL AS has_previous
FROM slots AS own LEFT JOIN slots AS past ON past.ap_tag = own.ap_tag AND past.tod = own.tod AND past.day = own.day - 1
