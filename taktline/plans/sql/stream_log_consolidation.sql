SELECT * EXCLUDE (notes, n_operators) FROM {{consolidate_log}}
