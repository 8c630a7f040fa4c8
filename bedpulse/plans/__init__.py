"""Batch jobs and analyses, organized by subject.

Each module contains DataFrame transformations, the jobs that write their results, and queries of
the form `query(spark, data_dir)` that run them on a directory of tables. If a query's job writes
output, the query directs it to a scratch directory and returns the result read back from there.
"""
