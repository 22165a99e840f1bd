SELECT tab, coalesce(date_form, 'unreadable') AS date_form, day, count(*) AS n_rows,
       min(parsed_at) AS first_at, max(parsed_at) AS last_at
FROM (
    SELECT 'stops' AS tab, @trimmed(started) AS cell FROM stops
    UNION ALL SELECT 'injection_log', @trimmed(day_text) FROM injection_log
)
LEFT JOIN {{mixed_times}} USING (cell)
GROUP BY ALL
