"""Spark ML model training and inference on the feature table."""
