SELECT machine, day, @label(day) AS day_label, t[1] AS oee, t[2] AS availability, t[3] AS quality,
       t[4] AS performance, t[5] AS rejects, t[6] AS output_qty, t[7] AS net_h, t[8] AS stop_h, t[9] AS remaining_h
FROM (
    SELECT machine, day, list(text ORDER BY metric_pos) AS t FROM {{metric_texts}} WHERE report = 'history' GROUP BY ALL
)
