WITH lines AS (
    SELECT sheet_id, line_no, fields[1] AS c1, fields[2] AS c2, fields[3] AS c3, fields[4] AS c4, fields[5] AS c5,
           @trimmed(c1) AS cell
    FROM {{accepted_lines}} WHERE tab = 'stops'
), kept AS (
    SELECT sheet_id, line_no, day || '_' || @folded(c2) || '_' || @folded(c3) AS production_key,
           @number(c4) AS stop_s, @trimmed(c5) AS reason
    FROM lines JOIN {{mixed_times}} USING (cell)
    WHERE day IS NOT NULL AND stop_s < 23400
), shares AS (
    SELECT production_key, 'total' AS measure, stop_s FROM kept
    UNION ALL
    SELECT production_key, 'parada_' || reason, stop_s
    FROM kept SEMI JOIN (FROM {{resolve_columns}} WHERE field = 'reason' AND cell_pos IS NOT NULL) USING (sheet_id)
    UNION ALL
    SELECT production_key, header, @number(cell)
    FROM kept JOIN {{headed_cells}} USING (sheet_id, line_no) WHERE starts_with(header, 'parada_')
)
SELECT production_key, measure, sum(stop_s) AS seconds, @hours(seconds) AS hours FROM shares GROUP BY 1, 2
