"""Incremental refresh of stored readings, slots and profiles as new batches arrive."""
