UNPIVOT (
    SELECT machine, day,
           if(availability > 1.000001, availability, NULL) AS availability_over_one,
           if(performance > 1.000001, performance, NULL) AS performance_over_one,
           if(remaining_h < -0.000001, remaining_h, NULL) AS shift_overrun,
           if(d.output_qty < 0, d.output_qty, NULL) AS negative_output,
           if(d.output_qty > 0 AND net_h = 0, d.output_qty, NULL) AS output_without_time,
           if(summed_stop_h > 24, summed_stop_h, NULL) AS downtime_rescaled,
           nullif(n_unrated, 0)::DOUBLE AS standard_gap
    FROM {{machine_day_oee}} d
    JOIN {{machine_day_sums}} USING (machine, day)
) ON COLUMNS(* EXCLUDE (machine, day)) INTO NAME finding VALUE observed
