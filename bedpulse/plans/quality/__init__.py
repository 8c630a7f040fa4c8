"""Data quality checks for the stored observations."""
