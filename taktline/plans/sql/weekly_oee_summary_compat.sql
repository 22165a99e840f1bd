SELECT machine, day, family, zero AS oee, zero AS availability, zero + 1 AS quality,
       if(mul > 0 AND net_h > 0 AND gph > 0, output_qty / mul / net_h / gph, zero) AS performance,
       zero AS rejects, output_qty, net_h, if(summed > 24, summed / 3600, summed) AS stop_h,
       9 - net_h - stop_h AS remaining_h
FROM {{five_day_grid}}
LEFT JOIN (
    SELECT machine, day, 0::DOUBLE AS zero, sum(if(family = 'INYECCION', 0, qty)) AS output_qty,
           sum(net_s) / 3600 AS net_h, sum(round(stop_h * 100)) / 100 AS summed, avg(gph) AS gph, avg(mul) AS mul
    FROM {{union_fact_sources}}
    WHERE origin = 'sensor'
    GROUP BY machine, day
) USING (machine, day)
