SELECT * FROM {{typed_entries}} WHERE status = 'kept'
