"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output
use a new directory under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL, the
matching ``*_sql`` module holds its DuckDB equivalent, and the tests compare the two results.
"""
