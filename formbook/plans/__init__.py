"""Named queries that run the library's jobs and reports against a directory of source tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. ``sf_dir`` is the source directory, which stores
each table as ``<name>.parquet``. Intermediate output is written to a working directory on the cluster's
shared storage; the source tables are never modified.

Each module's ``_sql`` counterpart is an independent DuckDB SQL implementation of the same queries, used in tests.
"""
