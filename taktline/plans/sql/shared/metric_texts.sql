-- The nine metrics as text, one row each, for all history and for both reports.
SELECT report, machine, day, unnest(range(1, 10))::INT AS metric_pos,
       unnest(['OEE', 'Disponibilidad', 'Calidad', 'Rendimiento', 'CANT. NO CONFORMES', 'CANT. REAL',
               'Tiempo Neto [h]', 'Tiempo de parada [h]', 'Tiempo restante [h]']) AS metric,
       coalesce(unnest(
           [printf('%.2f%%', if(x = 0, 0, x * 100)) FOR x IN [oee, availability, quality, performance]]
           || [regexp_replace(printf('%.0f', x), '^-0$', '0') FOR x IN [rejects, output_qty]]
           || [printf('%.2f', if(x = 0, 0, x)) FOR x IN [net_h, stop_h, remaining_h]]
       ), '-') AS text
FROM (
    SELECT 'history' AS report, * FROM {{machine_day_oee}}
    UNION ALL BY NAME SELECT 'daily' AS report, * FROM {{two_day_report}}
    UNION ALL BY NAME SELECT 'weekly' AS report, * FROM {{weekly_oee_summary}}
)
