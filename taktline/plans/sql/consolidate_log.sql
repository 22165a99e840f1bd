SELECT injection_key, min(day) AS day, arg_min(machine, row_seq) AS machine, arg_min(part_name, row_seq) AS part_name,
       arg_min(shift, row_seq) AS shift, arg_min(notes, row_seq) AS notes, count(*) AS n_entries,
       sum(log_rejects) AS log_rejects, sum(shots) AS shots, sum(cavities) AS cavities, sum(log_qty) AS log_qty,
       sum(log_qty_real) AS log_qty_real,
       string_agg(operator_id, '|' ORDER BY row_seq) FILTER (WHERE is_debut) AS operator_ids,
       count(DISTINCT operator_id) AS n_operators
FROM (
    SELECT *, row_seq = min(row_seq) OVER (PARTITION BY injection_key, operator_id) AS is_debut FROM {{kept_entries}}
)
GROUP BY ALL
