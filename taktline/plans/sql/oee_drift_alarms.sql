WITH RECURSIVE days AS (
    SELECT machine, day, least(greatest(oee, 0), 1) AS capped_oee,
           row_number() OVER (PARTITION BY machine ORDER BY day) AS n
    FROM {{running_days}}
    WHERE gph > 0 AND mul > 0
), walk AS (
    SELECT machine, NULL::DATE AS day, NULL::DOUBLE AS capped_oee, avg(days.capped_oee ORDER BY n) AS baseline,
           0::DOUBLE AS score, false AS alarm, 0::BIGINT AS n_alarms, 10::BIGINT AS step
    FROM days WHERE n <= 10 GROUP BY machine
    UNION ALL
    SELECT d.machine, d.day, d.capped_oee, baseline,
           greatest(0, if(alarm, 0, score) + baseline - d.capped_oee - 0.05) AS next_score,
           next_score > 0.5, n_alarms + (next_score > 0.5)::INT, d.n
    FROM walk JOIN days d ON d.machine = walk.machine AND d.n = step + 1
)
SELECT * EXCLUDE (step) FROM walk WHERE step > 10
