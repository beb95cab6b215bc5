SELECT DISTINCT ap_tag, passenger_count, time_stamp, slot
FROM usable_readings
