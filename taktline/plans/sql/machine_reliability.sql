WITH failures AS (
    SELECT machine_key, max(stop_s) AS stop_s,
           epoch(started_at - lag(started_at) OVER (PARTITION BY machine_key ORDER BY started_at)) / 3600 AS gap_h
    FROM {{kept_stops}} WHERE stop_s >= 300 GROUP BY machine_key, started_at
)
SELECT machine_key, coalesce(max(running_s), 0) / 3600 AS net_h, count(stop_s) AS n_failures,
       net_h / nullif(n_failures, 0) AS mtbf_h, avg(stop_s) / 3600 AS mttr_h, max(stop_s) / 3600 AS longest_h,
       median(gap_h) AS median_gap_h
FROM failures
FULL JOIN (SELECT machine_key, sum(net_s) AS running_s FROM {{kept_lots}} GROUP BY ALL) USING (machine_key)
WHERE machine_key != ''
GROUP BY machine_key
