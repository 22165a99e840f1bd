SELECT machine, day, r.family, coalesce(oee, zero) AS oee, coalesce(availability, zero) AS availability,
       zero + 1 AS quality, coalesce(performance, zero) AS performance, zero AS rejects,
       output_qty, net_h, stop_h, remaining_h
FROM (SELECT *, unnest([DATE '2024-01-29', DATE '2024-01-30']) AS day FROM roster) r
LEFT JOIN (
    SELECT DISTINCT machine, 0::DOUBLE AS zero
    FROM {{union_fact_sources}}
    WHERE (origin = 'log') = (family = 'INYECCION')
) USING (machine)
LEFT JOIN {{machine_day_oee}} USING (machine, day)
