SELECT tab, day, count(*) AS n_rows, count(DISTINCT loaded_at::DATE) AS n_deliveries, sum(amount) AS total,
       min(row_seq) AS first_seq, max(row_seq) AS last_seq,
       CASE WHEN max(loaded_at) < '2024-01-15' THEN 'untouched' WHEN min(loaded_at) >= '2024-01-15' THEN 'new'
            ELSE 'extended' END AS change
FROM (
    SELECT 'lots' AS tab, day, loaded_at, row_seq, qty AS amount FROM {{kept_lots}}
    UNION ALL SELECT 'stops', day, loaded_at, row_seq, stop_s FROM {{kept_stops}}
    UNION ALL SELECT 'injection_log', day, loaded_at, row_seq, log_qty FROM {{kept_entries}}
)
GROUP BY ALL
