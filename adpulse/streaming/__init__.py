"""Structured Streaming jobs: file ingest and continuously maintained staging and fact."""
