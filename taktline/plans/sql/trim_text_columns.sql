SELECT row_seq, @trimmed(day_text) AS day_text, @trimmed(machine) AS machine, @trimmed(part_code) AS part_code,
       @trimmed(qty) AS qty, @trimmed(net_s) AS net_s, @trimmed(process_s) AS process_s,
       @trimmed(planned_stops) AS planned_stops, @trimmed(unplanned_stops) AS unplanned_stops,
       @trimmed(short_stops) AS short_stops, @trimmed(setup) AS setup, loaded_at
FROM lots
