SELECT s.* EXCLUDE (cell), parsed_at AS started_at, day,
       day || '_' || machine_key || '_' || part_key AS production_key,
       CASE WHEN stop_s >= 23400 THEN 'too_long' WHEN day IS NULL THEN 'undated' ELSE 'kept' END AS status
FROM (
    SELECT row_seq, loaded_at, @trimmed(started) AS cell, @folded(machine) AS machine_key,
           @folded(part_code) AS part_key, @trimmed(reason) AS reason, @number(stop_s) AS stop_s
    FROM stops
) s
LEFT JOIN {{mixed_times}} USING (cell)
