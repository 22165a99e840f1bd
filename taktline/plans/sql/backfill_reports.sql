WITH times AS (
    SELECT DISTINCT plant_time AS as_of FROM {{report_calendar}}
), seen AS (
    SELECT as_of, machine, false AS is_logged FROM {{kept_lots}} JOIN times ON loaded_at <= as_of
    UNION
    SELECT as_of, arg_min(machine, row_seq), true
    FROM {{kept_entries}} JOIN times ON loaded_at <= as_of GROUP BY as_of, injection_key
)
SELECT run_id, machine, day, coalesce(oee, zero) AS oee, coalesce(availability, zero) AS availability,
       zero + 1 AS quality, coalesce(performance, zero) AS performance, zero AS rejects,
       output_qty, net_h, stop_h, remaining_h
FROM (
    SELECT run_id, plant_time AS as_of, day, machine, family = 'INYECCION' AS is_logged
    FROM roster JOIN {{report_calendar}} ON window_days = 2
)
LEFT JOIN (SELECT *, 0::DOUBLE AS zero FROM seen) USING (as_of, machine, is_logged)
LEFT JOIN {{machine_days_as_of}} USING (as_of, machine, day)
