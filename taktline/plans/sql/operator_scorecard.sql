SELECT @folded(operator_id) AS operator_key, count(*) AS n_entries, count(DISTINCT day) AS n_days,
       count(DISTINCT @folded(machine)) AS n_machines, sum(log_qty) AS log_qty, sum(log_rejects) AS log_rejects,
       sum(log_rejects) / sum(log_qty) AS reject_rate, sum(log_qty * usual_rate) AS expected_rejects,
       sum(log_rejects) / nullif(expected_rejects, 0) AS reject_index
FROM (
    SELECT *, sum(log_rejects) OVER part / sum(log_qty) OVER part AS usual_rate
    FROM {{kept_entries}}
    WHERE log_qty > 0 AND log_rejects BETWEEN 0 AND log_qty
    WINDOW part AS (PARTITION BY @folded(part_name))
)
GROUP BY operator_key
