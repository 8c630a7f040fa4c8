"""Spark ML models trained on the observations."""
