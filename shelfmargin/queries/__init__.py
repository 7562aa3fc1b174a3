"""Predefined reports, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains one Parquet file or directory per source table, named ``<table>.parquet``.
Batch reports over the source tables also accept a warehouse directory.
Reports that write tables use the session's scratch directory; to persist those tables, call
the underlying job with your own warehouse.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
