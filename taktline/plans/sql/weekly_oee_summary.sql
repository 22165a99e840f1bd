SELECT machine, day, g.family, report_pos, oee, availability, quality, performance, rejects, output_qty, net_h,
       stop_h, remaining_h
FROM {{five_day_grid}} g
LEFT JOIN {{running_days}} USING (machine, day)
