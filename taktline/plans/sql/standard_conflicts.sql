SELECT standard_key,
       CASE WHEN n_machines > 1 THEN 'collision' WHEN n_variants > 1 THEN 'conflict' ELSE 'repeat' END AS kind,
       * EXCLUDE (standard_key)
FROM (
    SELECT standard_key, count(*) AS n_rows, count(DISTINCT @compacted(machine)) AS n_machines,
           count(DISTINCT row(@squeezed(part_name), gph, mul, divisor)) AS n_variants, min(row_seq) AS kept_seq,
           arg_min(gph, row_seq) AS kept_gph, min(gph) AS min_gph, max(gph) AS max_gph
    FROM {{typed_standards}}
    GROUP BY ALL
)
WHERE n_rows > 1
