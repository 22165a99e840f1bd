SELECT sheet_id, line_no, tab, list(coalesce(cells[cell_pos], '') ORDER BY field_pos) AS fields
FROM sheet_lines
JOIN {{resolve_columns}} USING (sheet_id)
JOIN {{tab_fields}} USING (tab, field)
WHERE line_no > 1 AND sheet_ok
GROUP BY ALL
