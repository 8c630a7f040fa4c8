"""Atomic, idempotent sinks that make jobs safe to interrupt or retry."""
