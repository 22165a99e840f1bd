SELECT tab, machine, count(*) AS n_rows, sum(pieces) AS pieces, count(DISTINCT day) AS n_days, suggested_machine
FROM (
    SELECT 'lots' AS tab, machine, day, qty AS pieces FROM {{kept_lots}}
    UNION ALL SELECT 'injection_log', machine, day, log_qty FROM {{kept_entries}}
)
LEFT JOIN (SELECT @compacted(machine) AS bare, arg_min(machine, report_pos) AS suggested_machine FROM roster GROUP BY 1)
    ON bare = @compacted(machine)
WHERE machine NOT IN (SELECT machine FROM roster)
GROUP BY ALL
