SELECT row_seq, l.machine AS typed_machine, e.machine FROM injection_log l JOIN {{typed_entries}} e USING (row_seq)
