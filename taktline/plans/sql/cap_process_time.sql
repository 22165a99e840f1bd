SELECT day, machine, part_spelling, uncapped_process_s, process_s FROM {{aggregate_lots}}
