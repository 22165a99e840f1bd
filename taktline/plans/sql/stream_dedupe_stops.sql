SELECT DISTINCT machine_key, part_key, started_at, stop_s, reason FROM {{kept_stops}}
