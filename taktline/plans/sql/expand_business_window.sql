SELECT machine, cutoff, (row_number() OVER (PARTITION BY machine, cutoff ORDER BY day))::INT AS day_pos, day
FROM (
    SELECT *, cutoff - unnest(range(7))::INT AS day FROM (SELECT DISTINCT machine, day AS cutoff FROM {{kept_lots}})
)
WHERE isodow(day) <= 5
