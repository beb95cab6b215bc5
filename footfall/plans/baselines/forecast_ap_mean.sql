SELECT ap_mean AS passenger_count, ap_tag, slot
FROM ap_means, next_hours
