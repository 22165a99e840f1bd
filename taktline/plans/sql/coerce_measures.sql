WITH cells AS (
    SELECT 'lots' AS tab, field, cell FROM lots UNPIVOT INCLUDE NULLS (
        cell FOR field IN (qty, net_s, process_s, planned_stops, unplanned_stops, short_stops, setup))
    UNION ALL SELECT 'stops', 'stop_s', stop_s FROM stops
    UNION ALL SELECT 'standards', field, cell FROM standards UNPIVOT INCLUDE NULLS (
        cell FOR field IN (gph, mul, divisor))
    UNION ALL SELECT 'injection_log', field, cell FROM injection_log UNPIVOT INCLUDE NULLS (
        cell FOR field IN (log_rejects, shots, cavities, log_qty, log_qty_real))
), classified AS (
    SELECT tab, field, @comma_value(cell) AS value,
           CASE WHEN @trimmed(cell) = '' THEN 'blank' WHEN value IS NULL THEN 'malformed'
                WHEN contains(cell, ',') THEN 'comma' ELSE 'valid' END AS kind
    FROM cells
)
SELECT tab, field, count(*) FILTER (WHERE kind = 'blank') AS n_blank, count(*) FILTER (WHERE kind = 'valid') AS n_valid,
       count(*) FILTER (WHERE kind = 'comma') AS n_comma_only,
       count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE kind = 'valid' AND value < 0) AS n_negative,
       sum(if(kind = 'valid', value, 0)) AS total, sum(coalesce(value, 0)) AS total_with_commas
FROM {{tab_fields}}
LEFT JOIN classified USING (tab, field)
WHERE field NOT IN ('day_text', 'started', 'machine', 'part_code', 'part_name', 'reason',
                    'operator_id', 'shift', 'notes')
GROUP BY ALL
