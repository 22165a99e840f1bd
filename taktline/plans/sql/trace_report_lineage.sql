WITH sources AS (
    SELECT machine, day, machine AS lot_machine, part_spelling, production_key, standard_key, NULL AS injection_key
    FROM {{production_facts}} JOIN roster USING (machine) WHERE family != 'INYECCION'
    UNION ALL
    SELECT l.machine, l.day, f.machine, part_spelling, production_key, standard_key, injection_key
    FROM {{consolidate_log}} l JOIN roster USING (machine) LEFT JOIN {{production_facts}} f USING (injection_key)
    WHERE family = 'INYECCION'
), uses AS (
    SELECT 'lots' AS tab, row_seq, s.machine, s.day
    FROM sources s JOIN {{kept_lots}} l ON (l.day, l.machine, l.part_spelling) = (s.day, lot_machine, s.part_spelling)
    UNION ALL SELECT 'stops', row_seq, s.machine, s.day FROM sources s JOIN {{kept_stops}} USING (production_key)
    UNION ALL SELECT 'standards', row_seq, s.machine, s.day FROM sources s JOIN {{dedupe_standards}} USING (standard_key)
    UNION ALL SELECT 'injection_log', row_seq, s.machine, s.day FROM sources s JOIN {{kept_entries}} USING (injection_key)
), raw_rows AS (
    SELECT 'lots' AS tab, row_seq, day AS own_day, status, qty AS amount FROM {{typed_lots}}
    UNION ALL SELECT 'stops', row_seq, day, status, stop_s FROM {{typed_stops}}
    UNION ALL SELECT 'injection_log', row_seq, day, status, log_qty FROM {{typed_entries}}
    UNION ALL
    SELECT 'standards', row_seq, NULL, if(row_seq IN (SELECT row_seq FROM {{dedupe_standards}}), 'kept', 'shadowed'), NULL
    FROM standards
)
SELECT tab, row_seq, machine, day, count(day) AS n_uses,
       CASE WHEN day IS NOT NULL THEN 'reported' WHEN status != 'kept' THEN status
            WHEN isodow(own_day) > 5 THEN 'weekend' ELSE 'unmatched' END AS fate,
       amount
FROM raw_rows LEFT JOIN (FROM uses WHERE isodow(day) <= 5) USING (tab, row_seq)
GROUP BY ALL
