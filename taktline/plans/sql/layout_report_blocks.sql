SELECT * FROM {{write_family_reports}}
