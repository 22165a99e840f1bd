SELECT row_seq, day, lots.machine, part_code, production_key FROM lots JOIN {{typed_lots}} USING (row_seq)
