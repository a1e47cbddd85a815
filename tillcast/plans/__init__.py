"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that also write tables accept an ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log the path. A job module's companion ``*_sql`` module defines equivalent DuckDB
queries, which the tests use as an independent reference.
"""
