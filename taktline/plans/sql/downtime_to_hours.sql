SELECT *, @hours(stop_s) AS stop_h FROM {{attach_downtime}}
