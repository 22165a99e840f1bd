"""Job entry points. Each takes a SparkSession and an input folder and returns a DataFrame.

Jobs that persist data accept an ``output`` folder and return the data they wrote. If it is omitted,
they write to a new folder under ``spark.checkpoint.dir``.
"""
