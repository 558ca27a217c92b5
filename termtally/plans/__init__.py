"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; `termtally.sources.tables` lists
the tables. Queries that write files use a new directory under ``spark.checkpoint.dir``.
The ``*_SQL`` constant next to a query is its DuckDB reference implementation, which the tests
use to validate the query's result.
"""
