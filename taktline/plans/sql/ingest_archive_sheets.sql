SELECT sheet_id, line_no, sheets.tab, fields IS NOT NULL AS accepted, array_to_string(fields, '|') AS field_values
FROM sheet_lines
LEFT JOIN sheets USING (sheet_id)
LEFT JOIN {{accepted_lines}} USING (sheet_id, line_no)
WHERE line_no > 1
