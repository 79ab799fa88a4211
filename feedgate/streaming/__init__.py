"""Structured Streaming jobs: file ingestion as files arrive and live run status."""
