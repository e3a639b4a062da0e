"""Batch jobs that run analyses and write reports, or update stored tables.

The ``*_query(spark, data_dir)`` functions run a job on a folder of Parquet tables, write its output
to the shared checkpoint folder, and return that output.
"""
