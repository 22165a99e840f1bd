SELECT ['family_week', 'family', 'week', 'total'][grouping(family, week_start) + 1] AS grain, family, week_start,
       count(*) AS n_days, count(DISTINCT machine) AS n_machines, sum(output_qty) AS output_qty, sum(net_h) AS net_h,
       sum(stop_h) AS stop_h, if(sum(process_s) > 0, sum(net_s) / sum(process_s), NULL) AS availability,
       avg(oee) AS mean_oee, median(oee) AS median_oee
FROM {{running_days}}
GROUP BY CUBE (family, week_start)
HAVING count(*) > 0
