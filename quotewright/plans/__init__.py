"""Analyses implemented as functions that take the input tables and return a DataFrame.

Each module ends with ``*_query(spark, data_dir)`` functions that run its analyses on a directory of
Parquet tables with the default rules. The corresponding ``*_sql`` module provides reference queries
in plain DuckDB SQL, which the tests compare the results against.
"""
