"""Predefined queries over a data directory containing the tables in ``schema.TABLE_SCHEMAS`` as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is treated as read-only; output
goes to a new directory in the cluster's shared storage. Where a result can be expressed in SQL, the matching ``*_sql``
module provides an independent DuckDB reference implementation, and the tests compare the two.
"""
