WITH RECURSIVE pairs AS (
    SELECT DISTINCT @folded(part_code) AS part_key, nullif(@folded(part_name), '') AS name
    FROM standards WHERE part_key != ''
), reachable AS (
    SELECT part_key, part_key AS member FROM pairs
    UNION
    SELECT reachable.part_key, b.part_key
    FROM reachable JOIN pairs a ON a.part_key = member JOIN pairs b ON b.name = a.name
)
SELECT reachable.part_key, min(member) AS cluster_key, count(DISTINCT member) AS n_codes,
       count(DISTINCT name) AS n_names, count(DISTINCT name) FILTER (WHERE member = reachable.part_key) AS own_names
FROM reachable
JOIN pairs ON pairs.part_key = member
GROUP BY reachable.part_key
