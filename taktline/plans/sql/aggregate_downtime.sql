SELECT production_key, reason, count(*) AS n_stops, sum(stop_s) AS reason_s,
       sum(sum(stop_s)) OVER (PARTITION BY production_key) AS key_s
FROM {{kept_stops}}
GROUP BY production_key, reason
