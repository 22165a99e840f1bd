SELECT row_seq, machine, part_code, @compacted(machine) || @compacted(part_code) AS standard_key FROM standards
