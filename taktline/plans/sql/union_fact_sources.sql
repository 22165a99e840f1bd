SELECT origin, day, machine, part_spelling, injection_key, coalesce(qty, 0) AS qty, coalesce(log_qty, 0) AS log_qty,
       coalesce(net_s, 0) AS net_s, coalesce(process_s, 0) AS process_s, coalesce(stop_h, 0) AS stop_h,
       @comma_number(gph) AS gph, @comma_number(mul) AS mul, family,
       coalesce(isodow(day) <= 5 AND (origin = 'log') = (family = 'INYECCION'), false) AS is_reported
FROM (
    SELECT 'log' AS origin, * FROM {{injection_facts}}
    UNION ALL BY NAME
    SELECT 'sensor' AS origin, * FROM {{production_facts}}
)
LEFT JOIN roster USING (machine)
