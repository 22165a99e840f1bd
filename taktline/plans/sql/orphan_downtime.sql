SELECT day, machine_key, part_key, count(*) AS n_stops, sum(stop_s) AS stop_s,
       CASE WHEN EXISTS (FROM {{kept_lots}} l WHERE l.machine_key = s.machine_key AND l.day = s.day) THEN 'other_part'
            WHEN EXISTS (FROM {{kept_lots}} l WHERE l.machine_key = s.machine_key) THEN 'no_production'
            ELSE 'unknown_machine' END AS cause
FROM {{kept_stops}} s
ANTI JOIN {{kept_lots}} USING (production_key)
GROUP BY day, machine_key, part_key
