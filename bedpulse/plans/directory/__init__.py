"""The hospital directory: daily load, change history and data quality checks."""
