SELECT window_start, reason, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_stops,
       sum(stop_s) AS stop_s, max(stop_s) AS max_stop_s
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{kept_stops}}
)
GROUP BY ALL
