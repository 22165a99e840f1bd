SELECT row_seq, production_key, reason, stop_s FROM {{typed_stops}} WHERE stop_s < 23400
