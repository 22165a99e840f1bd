SELECT *, day || '_' || machine_key || '_' || part_key AS production_key,
       CASE WHEN qty <= 0 THEN 'no_quantity' WHEN net_s <= 0 THEN 'no_net_time'
            WHEN day IS NULL THEN 'undated' ELSE 'kept' END AS status
FROM (
    SELECT row_seq, loaded_at, @day_first(day_cell) AS day,
           @trimmed(machine) AS machine, @trimmed(part_code) AS part_spelling,
           @folded(machine) AS machine_key, @folded(part_code) AS part_key,
           @compacted(machine) || @compacted(part_code) AS standard_key,
           @number(qty) AS qty, @number(net_s) AS net_s, @number(process_s) AS process_s,
           @number(planned_stops) AS planned_stops, @number(unplanned_stops) AS unplanned_stops,
           @number(short_stops) AS short_stops, @number(setup) AS setup
    FROM (SELECT *, @trimmed(day_text) AS day_cell FROM lots)
)
