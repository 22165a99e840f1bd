SELECT family, hour_start,
       sum(date_diff('second', greatest(started_at, hour_start), least(ended_at, hour_start + INTERVAL 1 HOUR)))::BIGINT
           AS stopped_s,
       count(*) AS n_stops, count(*) FILTER (WHERE started_at >= hour_start) AS n_started,
       count(DISTINCT machine_key) AS n_machines
FROM (
    SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start FROM {{stop_spans}}
)
GROUP BY ALL
