SELECT injection_key, day, machine, part_name, shift, notes FROM {{consolidate_log}}
