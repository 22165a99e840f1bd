WITH lines AS (
    SELECT sheet_id, line_no, fields[1] AS c1, fields[2] AS c2, fields[3] AS part_name, fields[7] AS pieces,
           @trimmed(c1) AS cell, @trimmed(c2) AS log_name
    FROM {{accepted_lines}} WHERE tab = 'injection_log'
), entries AS (
    SELECT sheet_id, line_no, coalesce(machine, log_name) AS known_as, @number(pieces) AS log_qty,
           day || '_' || @squeezed(known_as) || '_' || @squeezed(part_name) AS injection_key
    FROM lines JOIN {{mixed_times}} USING (cell) LEFT JOIN machine_aliases USING (log_name)
    WHERE day IS NOT NULL
), firsts AS (
    SELECT injection_key, header, first(cell ORDER BY sheet_id, line_no) FILTER (cell IS NOT NULL) AS first_cell
    FROM entries JOIN {{headed_cells}} USING (sheet_id, line_no)
    ANTI JOIN (SELECT sheet_id, cell_pos AS pos FROM {{resolve_columns}} WHERE field NOT IN ('shift', 'notes'))
        USING (sheet_id, pos)
    GROUP BY ALL
)
SELECT injection_key, header, first_cell, n_entries, log_qty
FROM (SELECT injection_key, count(*) AS n_entries, sum(log_qty) AS log_qty FROM entries GROUP BY ALL)
LEFT JOIN firsts USING (injection_key)
