WITH known AS (
    SELECT DISTINCT @folded(machine) AS machine_key, @squeezed(part_name) AS name FROM standards WHERE name != ''
), unknown AS (
    SELECT machine_key, name AS typed_name, count(*) AS n_entries
    FROM (SELECT @folded(machine) AS machine_key, @squeezed(part_name) AS name FROM {{kept_entries}} WHERE name != '')
    ANTI JOIN known USING (machine_key, name)
    GROUP BY ALL
), compared AS (
    -- levenshtein counts bytes here, so each pair's characters are first renamed to single bytes.
    SELECT machine_key, typed_name, name,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''))::INT AS distance
    FROM (
        SELECT *, string_split(upper(typed_name), '') AS a, string_split(upper(name), '') AS b,
               list_sort(list_distinct(a || b)) AS alphabet
        FROM unknown JOIN known USING (machine_key)
    )
)
SELECT machine_key, typed_name, n_entries, first(name ORDER BY distance, name) AS suggested_name,
       min(distance) AS distance
FROM unknown
LEFT JOIN (FROM compared WHERE distance <= 2) USING (machine_key, typed_name)
GROUP BY ALL
