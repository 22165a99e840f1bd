WITH old AS (
    SELECT day, machine, part_spelling, qty, net_s, process_s, @hours(stop_s) AS stop_h, gph, mul, part_name
    FROM (
        SELECT day, machine, part_spelling, production_key, standard_key, sum(qty) AS qty, sum(net_s) AS net_s,
               least(sum(process_s), 32400) AS process_s
        FROM {{kept_lots}} WHERE loaded_at < '2024-01-15' GROUP BY ALL
    )
    LEFT JOIN (
        SELECT production_key, sum(stop_s) AS stop_s FROM {{kept_stops}} WHERE loaded_at < '2024-01-15' GROUP BY ALL
    ) USING (production_key)
    LEFT JOIN (
        SELECT DISTINCT ON (standard_key) standard_key, gph_cell AS gph, mul_cell AS mul, part_name
        FROM {{typed_standards}} WHERE loaded_at < '2024-01-15' ORDER BY row_seq
    ) USING (standard_key)
)
SELECT day, machine, part_spelling, f.qty, f.net_s, f.process_s, f.stop_h, f.gph, f.mul, f.part_name,
       CASE WHEN old.qty IS NULL THEN 'inserted'
            WHEN greatest(abs(f.qty - old.qty), abs(f.net_s - old.net_s), abs(f.process_s - old.process_s),
                          abs(f.stop_h - old.stop_h)) > 1e-6
                 OR f.gph IS DISTINCT FROM old.gph OR f.mul IS DISTINCT FROM old.mul
                 OR f.part_name IS DISTINCT FROM old.part_name THEN 'updated'
            ELSE 'unchanged' END AS change
FROM {{production_facts}} f
LEFT JOIN old USING (day, machine, part_spelling)
