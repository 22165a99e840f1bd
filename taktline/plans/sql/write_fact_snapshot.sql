SELECT day, machine, part_spelling, reason, @hours(reason_s) AS reason_h, stop_h
FROM {{production_facts}}
JOIN {{aggregate_downtime}} USING (production_key)
WHERE reason_h > 0
