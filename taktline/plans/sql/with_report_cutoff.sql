SELECT row_seq, day, loaded_at,
       loaded_at::DATE - if(hour(loaded_at) >= 17, 0, [3, 1, 1, 1, 1, 1, 2][isodow(loaded_at)]) AS cutoff
FROM {{kept_lots}}
