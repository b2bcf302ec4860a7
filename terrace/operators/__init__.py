"""Reusable table operators: deduplication, time-series windows and quality checks."""
