"""Relational operators: staging, marketing metrics, time series, products, quality."""
