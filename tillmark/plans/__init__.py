"""Runnable reports and jobs. Each is a function that takes a SparkSession and the input data directory.

Jobs also take ``warehouse_dir``, where they publish their tables and models; it defaults to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL queries,
which the tests use as reference implementations.
"""
