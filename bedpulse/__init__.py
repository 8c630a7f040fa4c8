"""Emergency room bed availability on Spark: feed ingestion, streaming, marts and analytics."""

__version__ = "0.1.0"
