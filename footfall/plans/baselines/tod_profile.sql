SELECT ap_tag, tod, n_days, tod_mean, tod_median
FROM profile
