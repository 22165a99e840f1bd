SELECT injection_key, day, log_qty, sensor_qty, coalesce(n_sensed, 0) AS n_facts, log_qty - sensor_qty AS difference,
       CASE WHEN sensor_qty IS NULL THEN 'log_only' WHEN log_qty IS NULL THEN 'sensor_only'
            WHEN 10 * abs(difference) <= sensor_qty THEN 'agree' ELSE 'differ' END AS status,
       coalesce(log_qty * (n_sensed - 1), 0) AS overcounted_qty
FROM {{consolidate_log}}
FULL JOIN (
    SELECT injection_key, day, sum(qty) AS sensor_qty, count(*) AS n_sensed
    FROM {{production_facts}} f
    WHERE injection_key IS NOT NULL AND @squeezed(f.machine) IN (SELECT @squeezed(a.machine) FROM machine_aliases a)
    GROUP BY ALL
) USING (injection_key, day)
