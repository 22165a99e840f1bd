SELECT row_seq, gph, mul, divisor FROM {{typed_standards}}
