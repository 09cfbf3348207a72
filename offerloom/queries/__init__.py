"""Predefined queries over a directory of the standard Parquet tables.

Every query takes ``(spark, data_dir)``. A ``*_SQL`` constant next to a query holds the equivalent
DuckDB SQL, and the tests compare the two results. Queries that write tables use a scratch
warehouse; to persist the tables, run the job in :mod:`offerloom.plans` on your own warehouse.
"""
