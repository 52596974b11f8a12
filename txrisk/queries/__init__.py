"""Predefined queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

Queries that persist results write to a new scratch directory, so the data directory is never modified.
The ``*_sql`` module next to a query module holds the equivalent DuckDB SQL, used by the tests.
"""
