SELECT machine, day, if(c.oee IS NULL, 'added', 'revised') AS change, f.output_qty, f.net_h, f.stop_h, f.oee,
       c.output_qty AS closing_output_qty, c.net_h AS closing_net_h, c.stop_h AS closing_stop_h, c.oee AS closing_oee
FROM {{machine_day_oee}} f
LEFT JOIN (FROM {{machine_days_as_of}} WHERE as_of = day + INTERVAL 17 HOUR) c USING (machine, day)
WHERE c.oee IS NULL
   OR greatest(abs(f.output_qty - c.output_qty), abs(f.net_h - c.net_h), abs(f.stop_h - c.stop_h), abs(f.oee - c.oee))
      > 1e-6
