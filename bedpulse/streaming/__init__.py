"""Structured Streaming jobs.

Each `start_...` function takes a streaming DataFrame, a target and a `Schedule`, and returns the
running query. Queries with the signature `query(spark, data_dir)` stream a stored table through
the same job into a scratch directory, and return the output once all available input is processed.
"""
