SELECT *, unnest(['2024-01-24', '2024-01-25', '2024-01-26', '2024-01-29', '2024-01-30'])::DATE AS day FROM roster
