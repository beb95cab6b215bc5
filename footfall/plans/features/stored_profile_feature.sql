SELECT ap_tag, slot, total / 10 AS passenger_count, coalesce(rounded_mean, 0) AS profile_mean,
    rounded_mean IS NOT NULL AS has_profile
FROM update_slots LEFT JOIN profile USING (ap_tag, tod)
