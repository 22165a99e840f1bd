SELECT row_seq, day_text, day FROM lots JOIN {{typed_lots}} USING (row_seq)
