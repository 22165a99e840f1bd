WITH data_days AS (
    SELECT machine, day AS data_day FROM {{consolidate_log}} JOIN roster USING (machine) WHERE family = 'INYECCION'
    UNION SELECT machine, day FROM {{aggregate_lots}} JOIN roster USING (machine) WHERE family != 'INYECCION'
)
SELECT machine, day, family,
       CASE WHEN count(data_day) = 0 THEN 'never_seen' WHEN bool_or(data_day = day) THEN 'data' ELSE 'idle' END
           AS status,
       max(data_day) FILTER (WHERE data_day <= day) AS last_data_day, (day - last_data_day)::INT AS days_since
FROM (
    SELECT *, unnest(generate_series(DATE '2023-11-27', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS day FROM roster
)
LEFT JOIN data_days USING (machine)
WHERE isodow(day) <= 5
GROUP BY machine, day, family
