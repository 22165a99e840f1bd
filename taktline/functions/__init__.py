"""Column expressions for spreadsheet cells, the business calendar and report formatting.

Each function takes a column name (or any SQL expression) and returns a ``Column`` composed of Spark
built-in functions. None depends on the session time zone or ANSI mode. The package also includes
helpers that convert Python values to SQL literals.
"""
