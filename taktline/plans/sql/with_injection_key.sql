SELECT row_seq, day, machine, part_name, injection_key FROM {{kept_entries}}
