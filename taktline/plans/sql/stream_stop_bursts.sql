WITH openings AS (
    SELECT *, epoch(started_at - lag(started_at) OVER (PARTITION BY machine_key ORDER BY started_at)) > 300 AS opens
    FROM {{kept_stops}}
    WHERE machine_key != ''
)
SELECT machine_key, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_stops,
       count(*) FILTER (WHERE stop_s < 30) AS n_short, sum(stop_s) AS stop_s
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY machine_key ORDER BY started_at) AS burst FROM openings)
GROUP BY machine_key, burst
HAVING count(*) >= 3
