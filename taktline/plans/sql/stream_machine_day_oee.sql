SELECT machine, day, count(*) AS n_lots, count(DISTINCT part_spelling) AS n_spellings, output_qty, net_h,
       availability, performance, oee
FROM {{machine_day_oee}}
JOIN {{kept_lots}} USING (machine, day)
WHERE family != 'INYECCION'
GROUP BY ALL
