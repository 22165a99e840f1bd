SELECT *, gph > 0 AND mul > 0 AS usable
FROM (
    SELECT @compacted(machine) || @compacted(part_code) AS standard_key, row_seq, loaded_at,
           coalesce(machine, '') AS machine, coalesce(part_code, '') AS part_code, coalesce(part_name, '') AS part_name,
           coalesce(gph, '') AS gph_cell, coalesce(mul, '') AS mul_cell, coalesce(divisor, '') AS divisor_cell,
           @comma_number(gph) AS gph, @comma_number(mul) AS mul, @comma_number(divisor) AS divisor
    FROM standards
)
