SELECT injection_key, n_entries, log_rejects, shots, cavities, log_qty, log_qty_real FROM {{consolidate_log}}
