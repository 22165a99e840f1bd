SELECT * FROM {{typed_lots}} WHERE status = 'kept'
