SELECT day, machine, part_spelling, standard_key, gph, mul, divisor, part_name FROM {{production_facts}}
