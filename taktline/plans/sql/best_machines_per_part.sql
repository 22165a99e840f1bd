SELECT part_key,
       (row_number() OVER (PARTITION BY part_key ORDER BY qty * 3600 / net_s DESC, machine_key))::INT AS place,
       machine_key, qty, net_s, qty * 3600 / net_s AS pieces_per_h, count(*) OVER (PARTITION BY part_key) AS n_machines
FROM (SELECT part_key, machine_key, sum(qty) AS qty, sum(net_s) AS net_s FROM {{kept_lots}} GROUP BY ALL)
WHERE part_key != '' AND machine_key != '' AND net_s >= 3600
QUALIFY place <= 3 AND n_machines >= 2
