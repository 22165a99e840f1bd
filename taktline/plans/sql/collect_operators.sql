SELECT injection_key, operator_ids, n_operators FROM {{consolidate_log}}
