SELECT row_seq, day_text, day, day AS key_day FROM injection_log JOIN {{typed_entries}} USING (row_seq)
