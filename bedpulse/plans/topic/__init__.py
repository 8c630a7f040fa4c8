"""Checks for invalid, late and missing records in the topic archive."""
