WITH sensed AS (
    SELECT injection_key FROM {{production_facts}}
), readings AS (
    SELECT row_seq, @day_first(day_cell) AS day_first, @month_first(day_cell) AS month_first,
           '_' || @squeezed(machine) || '_' || @squeezed(part_name) AS key_end
    FROM {{typed_entries}}
)
SELECT row_seq, day_first, month_first,
       CASE WHEN month_first IS NULL THEN 'dropped' WHEN day_first IS NULL THEN 'month_first_only' ELSE 'moved' END
           AS effect,
       EXISTS (FROM sensed WHERE injection_key = day_first || key_end) AS day_first_matches,
       EXISTS (FROM sensed WHERE injection_key = month_first || key_end) AS month_first_matches
FROM readings
WHERE day_first IS DISTINCT FROM month_first
