SELECT machine, day, family, net_s, process_s, gph, mul, availability * performance AS oee, availability,
       1::DOUBLE AS quality, performance, 0::DOUBLE AS rejects, output_qty, net_h, stop_h,
       9 - net_h - stop_h AS remaining_h
FROM (
    SELECT *, net_s / 3600 AS net_h, if(summed_stop_h > 24, summed_stop_h / 3600, summed_stop_h) AS stop_h,
           if(process_s > 0, net_s / process_s, 0) AS availability,
           if(mul > 0 AND net_h > 0 AND gph > 0, output_qty / mul / net_h / gph, 0) AS performance
    FROM {{machine_day_sums}}
)
