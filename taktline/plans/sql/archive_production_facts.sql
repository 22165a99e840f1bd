WITH lines AS (
    SELECT tab, sheet_id, line_no, fields[1] AS c1, fields[2] AS c2, fields[3] AS c3, fields[4] AS c4, fields[5] AS c5,
           fields[6] AS c6, fields[7] AS c7, fields[8] AS c8, fields[9] AS c9, fields[10] AS c10, @trimmed(c1) AS cell
    FROM {{accepted_lines}}
), lot_totals AS (
    SELECT @day_first(cell) AS day, @trimmed(c2) AS machine, @trimmed(c3) AS part_spelling,
           sum(@number(c4)) AS qty, sum(@number(c5)) AS net_s, least(sum(@number(c6)), 32400) AS process_s,
           sum(@number(c7)) AS planned_stops, sum(@number(c8)) AS unplanned_stops, sum(@number(c9)) AS short_stops,
           sum(@number(c10)) AS setup
    FROM lines
    WHERE tab = 'lots' AND day IS NOT NULL AND @number(c4) > 0 AND @number(c5) > 0
    GROUP BY ALL
), downtime AS (
    SELECT day || '_' || @folded(c2) || '_' || @folded(c3) AS production_key, sum(@number(c4)) AS stop_s
    FROM lines JOIN {{mixed_times}} USING (cell)
    WHERE tab = 'stops' AND @number(c4) < 23400
    GROUP BY ALL
), first_standards AS (
    SELECT DISTINCT ON (standard_key)
           @compacted(c1) || @compacted(c2) AS standard_key, c4 AS gph, c5 AS mul, c3 AS part_name
    FROM lines WHERE tab = 'standards' ORDER BY sheet_id, line_no
)
SELECT lot_totals.*, @hours(stop_s) AS stop_h, gph, mul, part_name
FROM lot_totals
LEFT JOIN downtime ON production_key = day || '_' || @folded(machine) || '_' || @folded(part_spelling)
LEFT JOIN first_standards ON standard_key = @compacted(machine) || @compacted(part_spelling)
