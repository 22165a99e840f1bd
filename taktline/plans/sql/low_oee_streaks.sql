SELECT machine, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, avg(oee) AS mean_oee,
       min(oee) AS min_oee, max(day) = max(latest) AS is_open
FROM (
    SELECT *, round(oee, 9) < 0.6 AS is_low, max(day) OVER (PARTITION BY machine) AS latest,
           row_number() OVER (PARTITION BY machine ORDER BY day)
           - row_number() OVER (PARTITION BY machine, is_low ORDER BY day) AS island
    FROM {{running_days}}
)
WHERE is_low
GROUP BY machine, island
HAVING count(*) >= 3
