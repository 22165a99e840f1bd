SELECT standard_key, row_seq, machine, part_code, part_name, gph, mul, divisor, usable,
       count(*) OVER (PARTITION BY standard_key) AS n_rows
FROM {{typed_standards}}
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY standard_key)
