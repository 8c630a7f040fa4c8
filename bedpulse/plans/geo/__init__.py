"""Geospatial analysis of live emergency room status."""
