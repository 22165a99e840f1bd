SELECT tab, unnest(fields) AS field, unnest(headers) AS expected, generate_subscripts(fields, 1) AS field_pos,
       generate_subscripts(fields, 1) <= n_required AS is_required
FROM (VALUES
    ('lots', 5,
     ['day_text', 'machine', 'part_code', 'qty', 'net_s', 'process_s', 'planned_stops', 'unplanned_stops',
      'short_stops', 'setup'],
     ['Fecha Inicio', 'Maquina', 'Pieza', 'Cantidad Real', 'Tiempo Neto', 'Tiempo de Proceso', 'Paradas Planificadas',
      'Paradas No Planificadas', 'Paradas Cortas', 'Setup Real']),
    ('stops', 4,
     ['started', 'machine', 'part_code', 'stop_s', 'reason'],
     ['Inicio', 'Nombre Maquina', 'Receta', 'Cantidad de Segundos', 'Descripcion Mensaje']),
    ('standards', 6,
     ['machine', 'part_code', 'part_name', 'gph', 'mul', 'divisor'],
     ['Máquina', 'CodigodePieza', 'Pieza', 'GPH', 'MUL', 'DIV']),
    ('injection_log', 3,
     ['day_text', 'machine', 'part_name', 'log_rejects', 'shots', 'cavities', 'log_qty', 'log_qty_real',
      'operator_id', 'shift', 'notes'],
     ['FECHA', 'MÁQUINA', 'PIEZA', 'CANT. NO CONFORMES', 'CANT. DE GOLPES INYECCIÓN', 'CANT. BOCAS',
      'CANT. SUB DIARIA', 'CANT SUB DIARIA REAL', 'ID OPERARIO', 'TURNO', 'NOTAS'])
) tabs(tab, n_required, fields, headers)
