"""Incremental and streaming jobs over landing quote batches."""
