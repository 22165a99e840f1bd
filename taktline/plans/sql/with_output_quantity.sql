SELECT machine, day, family, sum(qty) AS qty, sum(log_qty) AS log_qty,
       sum(if(family = 'INYECCION', log_qty, qty)) AS output_qty
FROM {{union_fact_sources}}
WHERE is_reported
GROUP BY ALL
