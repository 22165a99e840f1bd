SELECT family, reason_key, n_stops, stop_s / 3600 AS stop_h, (row_number() OVER ranking)::INT AS place,
       stop_s / sum(stop_s) OVER whole AS share, sum(stop_s) OVER ranking / sum(stop_s) OVER whole AS cumulative_share,
       5 * (sum(stop_s) OVER ranking - stop_s) < 4 * sum(stop_s) OVER whole AS is_vital
FROM (
    SELECT family, upper(reason) AS reason_key, count(*) AS n_stops, sum(stop_s) AS stop_s
    FROM {{stop_spans}} GROUP BY ALL
)
WINDOW whole AS (PARTITION BY family), ranking AS (PARTITION BY family ORDER BY stop_s DESC, reason_key)
