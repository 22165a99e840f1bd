SELECT day, machine, part_spelling, production_key, qty, net_s, process_s, stop_h, gph, mul, part_name
FROM {{production_facts}}
