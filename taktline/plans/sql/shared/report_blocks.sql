-- The thirteen lines of each machine in both reports.
WITH texts AS (
    SELECT * FROM {{metric_texts}} WHERE report != 'history'
), lines AS (
    SELECT report, machine, metric_pos + 2 AS line, metric AS label, list(text ORDER BY day) AS cells
    FROM texts GROUP BY ALL
    UNION ALL
    SELECT report, machine, 2, 'Métrica', list(@label(day) ORDER BY day)
    FROM texts WHERE metric_pos = 1 GROUP BY report, machine
    UNION ALL
    SELECT report, machine, unnest([1, 12, 13]), unnest(['--- ' || machine || ' ---', '', '']), ['', '', '', '', '']
    FROM (SELECT DISTINCT report, machine FROM texts)
)
SELECT * FROM lines JOIN roster USING (machine)
