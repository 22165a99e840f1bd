WITH starts AS (
    SELECT standard_key, row_seq, loaded_at, name AS part_name, gph, mul, divisor
    FROM (SELECT *, @trimmed(part_name) AS name FROM {{typed_standards}})
    QUALIFY row(name, gph, mul, divisor) IS DISTINCT FROM
            lag(row(name, gph, mul, divisor)) OVER (PARTITION BY standard_key ORDER BY loaded_at, row_seq)
)
SELECT standard_key, (row_number() OVER arrival)::INT AS version_no, row_seq, part_name, gph, mul, divisor,
       loaded_at AS valid_from, lead(loaded_at) OVER arrival AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW arrival AS (PARTITION BY standard_key ORDER BY loaded_at, row_seq)
