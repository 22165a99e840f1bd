SELECT row_seq, day, machine, part_spelling, qty, net_s FROM {{typed_lots}} WHERE qty > 0 AND net_s > 0
