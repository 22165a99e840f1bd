SELECT s.*, started_at + to_seconds(ceil(stop_s)::BIGINT) AS ended_at, coalesce(family, 'unlisted') AS family
FROM {{kept_stops}} s
LEFT JOIN (SELECT @folded(machine) AS machine_key, arg_min(family, report_pos) AS family FROM roster GROUP BY 1)
    USING (machine_key)
WHERE stop_s > 0
