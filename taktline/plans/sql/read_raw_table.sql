SELECT row_number() OVER (ORDER BY row_seq) AS source_pos, coalesce(COLUMNS(* EXCLUDE (row_seq, loaded_at)), '')
FROM injection_log
