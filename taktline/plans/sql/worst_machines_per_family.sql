SELECT family, week_start,
       (row_number() OVER (PARTITION BY family, week_start ORDER BY round(avg(oee), 9), report_pos))::INT AS place,
       machine, count(*) AS n_days, avg(oee) AS mean_oee, avg(availability) AS mean_availability,
       avg(performance) AS mean_performance
FROM {{running_days}}
JOIN roster USING (machine, family)
WHERE gph > 0 AND mul > 0
GROUP BY family, week_start, machine, report_pos
HAVING count(*) >= 3
QUALIFY place <= 5
