SELECT ap_tag, passenger_count, time_stamp, origin
FROM merged_readings
