SELECT DISTINCT ON (machine_key, day) *
FROM (
    SELECT machine_key, day, row_seq, reason, loaded_at AS alerted_at, count(*) OVER arrival AS n_stops,
           sum(stop_s) OVER arrival AS total_s
    FROM {{kept_stops}}
    WHERE stop_s > 0 AND machine_key != ''
    WINDOW arrival AS (PARTITION BY machine_key, day ORDER BY loaded_at, row_seq)
)
WHERE total_s >= 7200
ORDER BY n_stops
