SELECT *, day || '_' || @squeezed(machine) || '_' || @squeezed(part_name) AS injection_key,
       if(day IS NULL, 'undated', 'kept') AS status
FROM (
    SELECT row_seq, loaded_at, day_cell, day, coalesce(a.machine, l.log_name) AS machine,
           coalesce(part_name, '') AS part_name, coalesce(operator_id, '') AS operator_id, shift, notes,
           @number(log_rejects) AS log_rejects, @number(shots) AS shots, @number(cavities) AS cavities,
           @number(log_qty) AS log_qty, @number(log_qty_real) AS log_qty_real
    FROM (SELECT *, @trimmed(day_text) AS day_cell, @trimmed(machine) AS log_name FROM injection_log) l
    LEFT JOIN machine_aliases a ON a.log_name = l.log_name
    LEFT JOIN {{mixed_times}} ON cell = day_cell
)
