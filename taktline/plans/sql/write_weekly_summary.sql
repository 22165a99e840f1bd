SELECT row_number() OVER (ORDER BY report_pos, line) AS row_no, label,
       cells[1] AS day_1, cells[2] AS day_2, cells[3] AS day_3, cells[4] AS day_4, cells[5] AS day_5
FROM {{report_blocks}}
WHERE report = 'weekly'
