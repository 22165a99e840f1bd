-- Machine-day metrics as they stood at each run that shows the day, and at the day's own close.
WITH views AS (
    SELECT day, plant_time AS as_of FROM {{report_calendar}} WHERE window_days = 2
    UNION SELECT day, day + INTERVAL 17 HOUR FROM {{machine_day_oee}}
), lot_totals AS (
    SELECT as_of, day, machine, part_spelling, production_key, standard_key, sum(qty) AS qty, sum(net_s) AS net_s,
           least(sum(process_s), 32400) AS process_s
    FROM {{kept_lots}} JOIN views USING (day) WHERE loaded_at <= as_of GROUP BY ALL
), downtime AS (
    SELECT as_of, production_key, sum(stop_s) AS stop_s
    FROM {{kept_stops}} JOIN views USING (day) WHERE loaded_at <= as_of GROUP BY ALL
), first_standards AS (
    SELECT DISTINCT ON (as_of, standard_key) as_of, standard_key, gph, mul, part_name
    FROM {{typed_standards}} JOIN lot_totals USING (standard_key) WHERE loaded_at <= as_of ORDER BY row_seq
), facts AS (
    SELECT *, @hours(stop_s) AS stop_h,
           if(part_name IS NULL, NULL, day || '_' || @squeezed(machine) || '_' || @squeezed(part_name)) AS injection_key
    FROM lot_totals
    LEFT JOIN downtime USING (as_of, production_key)
    LEFT JOIN first_standards USING (as_of, standard_key)
), log AS (
    SELECT as_of, day, injection_key, arg_min(machine, row_seq) AS machine, sum(log_qty) AS log_qty
    FROM {{kept_entries}} JOIN views USING (day) WHERE loaded_at <= as_of GROUP BY ALL
), sums AS (
    SELECT as_of, machine, day, sum(qty) AS output_qty, sum(coalesce(net_s, 0)) AS net_s,
           sum(coalesce(process_s, 0)) AS process_s, sum(round(coalesce(stop_h, 0) * 100)) / 100 AS summed_stop_h,
           avg(coalesce(gph, 0)) AS gph, avg(coalesce(mul, 0)) AS mul
    FROM (
        SELECT false AS is_logged, as_of, machine, day, qty, net_s, process_s, stop_h, gph, mul FROM facts
        UNION ALL
        SELECT true, as_of, log.machine, log.day, log_qty, net_s, process_s, stop_h, gph, mul
        FROM log LEFT JOIN facts USING (as_of, injection_key)
    )
    JOIN roster USING (machine)
    WHERE is_logged = (family = 'INYECCION')
    GROUP BY ALL
)
SELECT as_of, machine, day, output_qty, net_s / 3600 AS net_h,
       if(summed_stop_h > 24, summed_stop_h / 3600, summed_stop_h) AS stop_h, 9 - net_h - stop_h AS remaining_h,
       if(process_s > 0, net_s / process_s, 0) AS availability,
       if(mul > 0 AND net_h > 0 AND gph > 0, output_qty / mul / net_h / gph, 0) AS performance,
       availability * performance AS oee
FROM sums
