SELECT machine, day, output_qty, net_h, gph, mul, performance FROM {{machine_day_oee}}
