"""Ingestion and validation of the raw feeds."""
