SELECT day, machine, part_spelling, production_key, count(*) AS n_lots, sum(qty) AS qty, sum(net_s) AS net_s,
       least(sum(process_s), 32400) AS process_s, sum(planned_stops) AS planned_stops,
       sum(unplanned_stops) AS unplanned_stops, sum(short_stops) AS short_stops, sum(setup) AS setup,
       sum(process_s) AS uncapped_process_s
FROM {{kept_lots}}
GROUP BY ALL
