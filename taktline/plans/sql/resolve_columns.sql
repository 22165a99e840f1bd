WITH expected_fields AS (
    SELECT * FROM sheets JOIN {{tab_fields}} USING (tab)
), matches AS (
    SELECT sheet_id, field, cell_pos, header
    FROM expected_fields
    JOIN (
        SELECT sheet_id, unnest(cells) AS header, generate_subscripts(cells, 1)::INT AS cell_pos
        FROM sheet_lines WHERE line_no = 1
    ) USING (sheet_id)
    WHERE CASE WHEN field = 'stop_s' THEN regexp_matches(lower(header), 'segundo|cantidad')
               WHEN tab = 'standards' AND field = 'machine' THEN header IN ('Máquina', 'MÁQUINA')
               WHEN tab = 'injection_log' AND field = 'machine' THEN upper(@trimmed(header)) IN ('MÁQUINA', 'MAQUINA')
               ELSE header = expected END
    QUALIFY row_number() OVER (
        PARTITION BY sheet_id, field ORDER BY tab = 'standards' AND header != expected, cell_pos
    ) = 1
)
SELECT sheet_id, field, tab, is_required, cell_pos, header,
       bool_and(cell_pos IS NOT NULL OR NOT is_required) OVER (PARTITION BY sheet_id) AS sheet_ok
FROM expected_fields
LEFT JOIN matches USING (sheet_id, field)
