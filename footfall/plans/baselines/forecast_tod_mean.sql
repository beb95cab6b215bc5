SELECT rounded_mean AS passenger_count, ap_tag, slot
FROM profile JOIN next_hours USING (tod)
