"""Predefined jobs over a folder of Parquet tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist data write to a new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module reimplements
the jobs of its sibling module in DuckDB SQL where possible, and the tests compare the two.
"""
