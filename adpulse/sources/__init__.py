"""Parquet datasets, landed batches, progress markers and catalog tables."""
