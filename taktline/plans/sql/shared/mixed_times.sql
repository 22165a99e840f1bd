-- Every distinct trimmed date cell, with the form that reads it and the time that it gives.
WITH cells AS (
    SELECT @trimmed(started) AS cell FROM stops
    UNION SELECT @trimmed(day_text) FROM injection_log
    UNION SELECT @trimmed(cell) FROM (SELECT unnest(cells) AS cell FROM sheet_lines)
), halves AS (
    SELECT cell, split_part(cell, ' ', 1) AS d, string_split(split_part(cell, ' ', 2), ':') AS clock
    FROM cells
    WHERE regexp_full_match(cell, '[^ ]+( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
), readings AS (
    SELECT cell, clock, unnest(list_filter([
        {'date_form': 'd/M/yyyy', 'day': @day_first(d)},
        {'date_form': 'yyyy-M-d', 'day': @year_first(d)},
        {'date_form': 'd-M-yyyy', 'day': @day_first_dashed(d)},
        {'date_form': 'd/M/yy', 'day': @short_year(d)},
        {'date_form': 'M/d/yyyy', 'day': @month_first(d)}
    ], lambda reading: reading.day IS NOT NULL)[1])
    FROM halves
)
SELECT cell, date_form, day,
       day + make_time(coalesce(try_cast(clock[1] AS INT), 0), coalesce(clock[2]::INT, 0), coalesce(clock[3]::INT, 0))
           AS parsed_at
FROM readings
