SELECT production_key, count(*) AS n_spellings, sum(qty) AS qty, stop_h, stop_h * (count(*) - 1) AS extra_stop_h,
       first(machine ORDER BY qty DESC, machine, part_spelling) AS main_machine,
       first(part_spelling ORDER BY qty DESC, machine, part_spelling) AS main_spelling
FROM {{production_facts}}
GROUP BY production_key, stop_h
HAVING count(*) > 1
