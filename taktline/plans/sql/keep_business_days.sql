SELECT day, machine, part_spelling, qty, net_s FROM {{aggregate_lots}} WHERE isodow(day) <= 5
