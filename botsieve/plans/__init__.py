"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``NAME.parquet`` file or directory per table. Each query passes those
tables to a job or report, writes any output under a new scratch directory, and returns the result.
Where the result can be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB
reference query, and the tests compare the two.
"""
