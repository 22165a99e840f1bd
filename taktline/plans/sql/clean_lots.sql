SELECT row_seq, day, machine, part_spelling, qty, net_s, process_s, planned_stops, unplanned_stops, short_stops,
       setup, production_key, standard_key, status
FROM {{typed_lots}}
