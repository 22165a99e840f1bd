SELECT machine, day, family, sum(if(origin = 'log', log_qty, qty)) AS output_qty, sum(net_s) AS net_s,
       sum(process_s) AS process_s, sum(round(stop_h * 100)) / 100 AS summed_stop_h, avg(gph) AS gph, avg(mul) AS mul,
       count(*) FILTER (WHERE gph <= 0 OR mul <= 0) AS n_unrated
FROM {{union_fact_sources}}
WHERE is_reported
GROUP BY ALL
