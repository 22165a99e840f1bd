SELECT injection_key, log_qty, machine_lot, part_spelling, qty FROM {{injection_facts}}
