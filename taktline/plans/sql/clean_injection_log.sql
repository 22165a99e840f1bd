SELECT row_seq, day, machine, part_name, log_rejects, shots, cavities, log_qty, log_qty_real, injection_key, status
FROM {{typed_entries}}
