-- Every cell of an accepted line with its header, taking only the leftmost of equal headers.
SELECT sheet_id, line_no, header, pos, if(pos > len(cells), '', cells[pos]) AS cell
FROM sheet_lines
JOIN (
    SELECT sheet_id, header, min(pos) AS pos
    FROM (SELECT sheet_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS pos FROM sheet_lines WHERE line_no = 1)
    WHERE header != ''
    GROUP BY ALL
) USING (sheet_id)
SEMI JOIN {{accepted_lines}} USING (sheet_id, line_no)
