SELECT machine, day, net_s, process_s, availability FROM {{machine_day_oee}}
