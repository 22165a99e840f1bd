WITH rated AS (
    SELECT day, f.machine, part_spelling, row_seq, loaded_at,
           if(usable, qty / s.mul / (net_s / 3600) / s.gph, NULL) AS performance
    FROM {{production_facts}} f
    LEFT JOIN {{typed_standards}} s USING (standard_key)
)
SELECT day, machine, part_spelling, min(row_seq) AS first_seq,
       last(row_seq ORDER BY loaded_at, row_seq) FILTER (WHERE loaded_at::DATE <= day) AS in_force_seq,
       first(performance ORDER BY row_seq) AS performance_first,
       last(performance ORDER BY loaded_at, row_seq) FILTER (WHERE loaded_at::DATE <= day) AS performance_in_force
FROM rated
GROUP BY ALL
