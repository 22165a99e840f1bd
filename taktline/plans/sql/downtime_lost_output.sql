SELECT part_key, upper(reason) AS reason_key, count(*) AS n_stops, sum(stop_s) / 3600 AS stop_h,
       sum(if(usable, 0, stop_s)) / 3600 AS unrated_h, sum(if(usable, stop_s / 3600 * gph * mul, 0)) AS lost_pieces
FROM {{stop_spans}}
LEFT JOIN {{dedupe_standards}} ON standard_key = @compacted(machine_key) || @compacted(part_key)
GROUP BY ALL
