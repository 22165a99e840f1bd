WITH local_runs AS (
    SELECT run_id, timezone('America/Argentina/Buenos_Aires', timezone('UTC', run_at)) AS plant_time FROM report_runs
), cutoffs AS (
    SELECT *, plant_time::DATE - if(hour(plant_time) >= 17, 0, [3, 1, 1, 1, 1, 1, 2][isodow(plant_time)]) AS cutoff
    FROM local_runs
), days AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY day DESC) AS age
    FROM (SELECT *, cutoff - unnest(range(10))::INT AS day FROM cutoffs)
    WHERE isodow(day) <= 5
)
SELECT run_id, window_days, (window_days - age + 1)::INT AS day_pos, plant_time, cutoff, day, @label(day) AS day_label
FROM days
JOIN (VALUES (2), (5)) windows(window_days) ON age <= window_days
