-- Five business days back from a business day is exactly one week back.
SELECT machine, d.day, d.oee, count(*) FILTER (WHERE d.day - e.day < 7) AS n_days,
       avg(e.oee) FILTER (WHERE d.day - e.day < 7) AS mean_oee,
       sum(e.output_qty) FILTER (WHERE d.day - e.day < 7) AS window_qty,
       avg(e.oee) FILTER (WHERE d.day - e.day >= 7) AS previous_mean_oee
FROM {{running_days}} d
JOIN {{running_days}} e USING (machine)
WHERE d.day - e.day BETWEEN 0 AND 13
GROUP BY machine, d.day, d.oee
