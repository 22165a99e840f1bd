SELECT standard_key, if(usable IS NULL, 'absent', 'unusable') AS problem, count(*) AS n_lots, sum(qty) AS qty,
       sum(net_s) / 3600 AS net_h, min(day) AS first_day, max(day) AS last_day, usable_seq
FROM {{kept_lots}}
LEFT JOIN {{dedupe_standards}} USING (standard_key)
LEFT JOIN (SELECT standard_key, min(row_seq) AS usable_seq FROM {{typed_standards}} WHERE usable GROUP BY ALL)
    USING (standard_key)
WHERE usable IS NOT TRUE
GROUP BY ALL
