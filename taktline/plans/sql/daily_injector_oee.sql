SELECT * FROM {{two_day_report}} WHERE family = 'INYECCION'
