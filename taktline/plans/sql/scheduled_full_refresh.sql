WITH cells AS (
    SELECT r.machine, r.family, c.window_days, c.day, round_even(d.output_qty, 0) AS pieces,
           CASE WHEN d.machine IS NOT NULL THEN 0
                WHEN c.window_days = 2
                     AND r.machine IN (SELECT machine FROM {{two_day_report}} WHERE quality = 1) THEN 4
                ELSE 9 END AS dashes
    FROM roster r
    JOIN {{report_calendar}} c ON c.run_id = (SELECT arg_max(run_id, run_at) FROM report_runs)
    LEFT JOIN {{machine_day_oee}} d ON d.machine = r.machine AND d.day = c.day AND (c.window_days = 2 OR d.net_h > 0)
)
SELECT 'facts' AS output_kind, 'LOT_FAL' AS output_name, count(*) AS n_rows, count(DISTINCT machine) AS n_machines,
       min(day) AS first_day, max(day) AS last_day, coalesce(sum(qty), 0) AS total_qty, 0::BIGINT AS n_dashes
FROM {{production_facts}}
UNION ALL
SELECT if(window_days = 2, 'family', 'summary'), if(window_days = 2, family, 'Resumen Semanal'),
       13 * count(DISTINCT machine), count(DISTINCT machine), min(day), max(day), coalesce(sum(pieces), 0),
       sum(dashes)::BIGINT
FROM cells
GROUP BY 1, 2
