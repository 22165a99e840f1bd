SELECT day, machine, part_spelling, qty, family, report_pos FROM {{aggregate_lots}} JOIN roster USING (machine)
