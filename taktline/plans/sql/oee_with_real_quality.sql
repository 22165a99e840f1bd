SELECT *, reported_oee * quality AS oee
FROM (
    SELECT machine, day, sum(log_rejects) AS rejects, sum(log_qty) AS logged_qty,
           if(logged_qty > 0, least(greatest((logged_qty - sum(log_rejects)) / logged_qty, 0), 1), 1) AS quality,
           max(oee) AS reported_oee
    FROM {{machine_day_oee}}
    JOIN {{consolidate_log}} USING (machine, day)
    WHERE family = 'INYECCION'
    GROUP BY machine, day
)
