"""Batch jobs that apply the operators to the raw tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
