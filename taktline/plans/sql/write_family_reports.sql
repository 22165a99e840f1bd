SELECT family, row_number() OVER (PARTITION BY family ORDER BY report_pos, line) AS row_no, label,
       cells[1] AS day_1, cells[2] AS day_2
FROM {{report_blocks}}
WHERE report = 'daily'
