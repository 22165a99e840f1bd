SELECT *, @label(day) AS day_label FROM {{keep_business_days}}
