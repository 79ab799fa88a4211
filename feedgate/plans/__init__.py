"""Composed runs: ingestion, ingestion plus merge, and the monthly gold rebuild."""
