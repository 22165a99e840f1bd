SELECT machine, date_trunc('month', day)::DATE AS month_start, sum(if(rated, process_s / 3600, 0)) AS process_h,
       sum(if(rated, net_s / 3600, 0)) AS net_h, sum(if(rated, qty / mul / gph, 0)) AS ideal_h,
       sum(if(rated, process_s - net_s, 0)) / 3600 AS availability_loss_h, net_h - ideal_h AS speed_loss_h,
       sum(if(rated, 0, process_s / 3600)) AS unrated_h, if(process_h > 0, ideal_h / process_h, NULL) AS weighted_oee
FROM (SELECT *, gph > 0 AND mul > 0 AS rated FROM {{union_fact_sources}})
WHERE origin = 'sensor' AND family IS NOT NULL
GROUP BY machine, month_start
