SELECT day, machine, part_spelling, part_code, production_key, standard_key FROM {{production_facts}}
