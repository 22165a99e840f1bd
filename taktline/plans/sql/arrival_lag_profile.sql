SELECT tab, (loaded_at::DATE - day)::INT AS lag_days, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY tab ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY tab)
           AS cumulative_share
FROM (
    SELECT 'lots' AS tab, day, loaded_at FROM {{typed_lots}}
    UNION ALL SELECT 'stops', day, loaded_at FROM {{typed_stops}}
    UNION ALL SELECT 'injection_log', day, loaded_at FROM {{typed_entries}}
)
WHERE day IS NOT NULL
GROUP BY tab, lag_days
