SELECT machine, day, d.net_s, summed_stop_h, net_h, stop_h, remaining_h
FROM {{machine_day_oee}} d
JOIN {{machine_day_sums}} USING (machine, day)
