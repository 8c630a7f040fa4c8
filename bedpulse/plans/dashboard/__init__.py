"""Datasets for the live bed dashboard."""
