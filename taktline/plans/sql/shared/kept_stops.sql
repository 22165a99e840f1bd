SELECT * FROM {{typed_stops}} WHERE status = 'kept'
