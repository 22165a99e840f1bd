WITH firsts AS (
    SELECT machine_key, started_at, upper(arg_min(reason, row_seq)) AS reason
    FROM {{kept_stops}} WHERE machine_key != '' GROUP BY ALL
), transitions AS (
    SELECT machine_key, lag(reason) OVER along AS from_reason, reason AS to_reason,
           epoch(started_at - lag(started_at) OVER along) AS gap_s
    FROM firsts
    WINDOW along AS (PARTITION BY machine_key ORDER BY started_at)
    QUALIFY gap_s <= 1800
)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_reason) AS probability,
       probability / (sum(n_transitions) OVER (PARTITION BY to_reason) / sum(n_transitions) OVER ()) AS lift
FROM (
    SELECT from_reason, to_reason, count(*) AS n_transitions, count(DISTINCT machine_key) AS n_machines,
           avg(gap_s) AS mean_gap_s
    FROM transitions GROUP BY ALL
)
