SELECT machine, week_start, metric_pos, metric,
       coalesce(max(text) FILTER (WHERE isodow(day) = 1), '-') AS mon,
       coalesce(max(text) FILTER (WHERE isodow(day) = 2), '-') AS tue,
       coalesce(max(text) FILTER (WHERE isodow(day) = 3), '-') AS wed,
       coalesce(max(text) FILTER (WHERE isodow(day) = 4), '-') AS thu,
       coalesce(max(text) FILTER (WHERE isodow(day) = 5), '-') AS fri
FROM {{metric_texts}}
JOIN {{running_days}} USING (machine, day)
WHERE report = 'history'
GROUP BY ALL
