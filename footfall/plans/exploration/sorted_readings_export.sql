SELECT row_number() OVER (ORDER BY ap_tag NULLS LAST, time_stamp NULLS LAST, passenger_count NULLS LAST) AS row_no,
    ap_tag, passenger_count, time_stamp
FROM wifi_readings
