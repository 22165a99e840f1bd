SELECT status, day, count(*) AS n_rows, count(DISTINCT machine) AS n_machines, sum(qty) AS qty, sum(net_s) AS net_s,
       min(row_seq) AS first_seq, max(row_seq) AS last_seq
FROM {{typed_lots}}
GROUP BY ALL
