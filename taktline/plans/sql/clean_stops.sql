SELECT row_seq, started_at, day, machine_key, part_key, reason, stop_s, production_key, status
FROM {{typed_stops}}
