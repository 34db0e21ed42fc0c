"""Predefined batch jobs. Each takes a SparkSession and a data directory and returns its result.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules compute the same results in plain DuckDB SQL, as reference implementations for the tests.
"""
