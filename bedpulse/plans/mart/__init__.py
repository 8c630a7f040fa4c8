"""Build, incrementally load and validate the hourly regional mart."""
