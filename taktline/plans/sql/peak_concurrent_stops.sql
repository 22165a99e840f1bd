WITH pieces AS (
    SELECT midnight::DATE AS day, greatest(started_at, midnight) AS since,
           least(ended_at, midnight + INTERVAL 1 DAY) AS until
    FROM (
        SELECT *, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
        FROM {{stop_episodes}}
    )
), levels AS (
    SELECT day, instant, (sum(sum(step)) OVER along)::BIGINT AS n_down,
           date_diff('second', instant, lead(instant) OVER along) AS held_s
    FROM (SELECT day, unnest([since, until]) AS instant, unnest([1, -1]) AS step FROM pieces)
    GROUP BY day, instant
    WINDOW along AS (PARTITION BY day ORDER BY instant)
)
SELECT day, peak AS peak_machines, min(instant) FILTER (WHERE n_down = peak) AS peak_at,
       (sum(held_s) FILTER (WHERE n_down = peak))::BIGINT AS peak_s, sum(n_down * held_s)::BIGINT AS down_machine_s
FROM (SELECT *, max(n_down) OVER (PARTITION BY day) AS peak FROM levels)
GROUP BY ALL
