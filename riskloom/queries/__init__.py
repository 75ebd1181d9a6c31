"""Predefined queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
run a job write its output to a new directory under ``spark.checkpoint.dir`` and return that output.

Where a query can be expressed in plain SQL, an accompanying ``*_SQL`` constant holds the DuckDB
equivalent. The tests compare the two results.
"""
