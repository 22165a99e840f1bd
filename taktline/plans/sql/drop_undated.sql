SELECT row_seq, day, machine, part_spelling, qty, net_s FROM {{typed_lots}} WHERE day IS NOT NULL
