"""Incremental reports fed by a stream of punches."""
