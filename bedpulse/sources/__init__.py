"""Readers for tables, raw API responses, topic records and relational databases."""
