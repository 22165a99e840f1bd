SELECT injection_key, l.day, l.machine, l.part_name, shift, log_rejects, shots, cavities, log_qty, log_qty_real,
       operator_ids, f.machine AS machine_lot, part_spelling, f.part_name AS part_name_lot, qty, net_s, process_s,
       stop_h, gph, mul, divisor
FROM {{consolidate_log}} l
LEFT JOIN {{production_facts}} f USING (injection_key)
