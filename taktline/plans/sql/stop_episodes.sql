WITH openings AS (
    SELECT *, coalesce(started_at > max(ended_at) OVER (
        PARTITION BY machine_key ORDER BY started_at, row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM {{stop_spans}}
    WHERE machine_key != ''
)
SELECT machine_key, min(started_at) AS started_at, max(ended_at) AS ended_at,
       date_diff('second', min(started_at), max(ended_at)) AS episode_s, count(*) AS n_stops,
       sum(stop_s) AS reported_s, first(reason ORDER BY stop_s DESC, row_seq) AS main_reason
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY machine_key ORDER BY started_at, row_seq) AS episode FROM openings)
GROUP BY machine_key, episode
