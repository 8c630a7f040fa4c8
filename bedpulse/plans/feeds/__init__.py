"""Publish bed events from raw API responses and audit those responses."""
