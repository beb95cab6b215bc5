SELECT ap_tag, tod, rounded_mean AS profile_mean
FROM profile
