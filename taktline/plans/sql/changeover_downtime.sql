WITH compared AS (
    SELECT *, lag(part_key) OVER (PARTITION BY machine_key ORDER BY started_at, row_seq) AS previous
    FROM {{kept_stops}}
    WHERE machine_key != '' AND part_key != ''
), runs AS (
    SELECT *, sum((part_key != previous)::INT) OVER (PARTITION BY machine_key ORDER BY started_at, row_seq) AS run
    FROM compared
), costs AS (
    SELECT machine_key, first(previous ORDER BY started_at, row_seq) AS from_part, part_key AS to_part,
           sum(if(stop_s > 0 AND started_at < changed_at + INTERVAL 1 HOUR, stop_s, 0)) AS cost_s
    FROM (SELECT *, min(started_at) OVER (PARTITION BY machine_key, run) AS changed_at FROM runs WHERE run > 0)
    GROUP BY machine_key, run, part_key
)
SELECT from_part, to_part, count(*) AS n_changeovers, count(DISTINCT machine_key) AS n_machines,
       sum(cost_s) AS total_s, avg(cost_s) AS mean_s, max(cost_s) AS max_s
FROM costs
GROUP BY ALL
