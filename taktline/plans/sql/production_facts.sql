SELECT day, l.machine, part_spelling, @squeezed(part_spelling) AS part_code, production_key, qty, net_s, process_s,
       planned_stops, unplanned_stops, short_stops, setup, @hours(stop_s) AS stop_h, standard_key,
       gph_cell AS gph, mul_cell AS mul, divisor_cell AS divisor, part_name,
       if(part_name IS NULL, NULL, day || '_' || @squeezed(l.machine) || '_' || @squeezed(part_name)) AS injection_key
FROM (SELECT *, @compacted(machine) || @compacted(part_spelling) AS standard_key FROM {{aggregate_lots}}) l
LEFT JOIN {{downtime_totals}} USING (production_key)
LEFT JOIN (FROM {{typed_standards}} SEMI JOIN {{dedupe_standards}} USING (row_seq)) USING (standard_key)
