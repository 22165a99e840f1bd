SELECT day, machine, part_spelling, production_key, coalesce(stop_s, 0) AS stop_s
FROM {{aggregate_lots}}
LEFT JOIN {{downtime_totals}} USING (production_key)
