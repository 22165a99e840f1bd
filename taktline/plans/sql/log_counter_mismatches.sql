SELECT *, logged - expected AS difference
FROM (
    SELECT row_seq, day, machine, 'shots_times_cavities' AS rule, shots * cavities AS expected, log_qty AS logged
    FROM {{kept_entries}} WHERE shots != 0 AND cavities != 0
    UNION ALL
    SELECT row_seq, day, machine, 'pieces_less_rejects', log_qty - log_rejects, log_qty_real
    FROM {{kept_entries}} WHERE log_qty_real != 0
)
WHERE abs(difference) > 1e-6
