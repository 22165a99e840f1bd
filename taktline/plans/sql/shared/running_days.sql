SELECT *, @monday(day) AS week_start FROM {{machine_day_oee}} WHERE net_h > 0
