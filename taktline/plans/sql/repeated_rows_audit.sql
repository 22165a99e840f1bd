SELECT tab, min(row_seq) AS first_seq, max(row_seq) AS last_seq, count(*) AS n_copies,
       (epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) // 1000000 AS span_s,
       (count(*) - 1) * max(@number(measure)) AS excess
FROM (
    SELECT 'lots' AS tab, row_seq, loaded_at, qty AS measure,
           [day_text, machine, part_code, qty, net_s, process_s, planned_stops, unplanned_stops, short_stops, setup]
               AS cells
    FROM lots
    UNION ALL
    SELECT 'stops', row_seq, loaded_at, stop_s, [started, machine, part_code, stop_s, reason] FROM stops
    UNION ALL
    SELECT 'injection_log', row_seq, loaded_at, log_qty,
           [day_text, machine, part_name, log_rejects, shots, cavities, log_qty, log_qty_real,
            operator_id, shift, notes]
    FROM injection_log
)
GROUP BY tab, [@trimmed(cell) FOR cell IN cells]
HAVING count(*) > 1
