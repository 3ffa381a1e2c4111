"""Spark job definitions.

A table job takes ``(spark, data_dir)`` and keyword settings, reads the tables described in
``merloom.sources.tables`` and returns a DataFrame. A job that also writes output takes
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the jobs in the corresponding module, using
their default settings. The tests compare the results of the two.
"""
