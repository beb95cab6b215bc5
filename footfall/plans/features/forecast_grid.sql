SELECT run_id, ap_tag, slot, step_no, 0::DOUBLE AS passenger_count
FROM run_steps, (SELECT DISTINCT ap_tag FROM usable_readings WHERE day <> DATE '2016-09-10')
