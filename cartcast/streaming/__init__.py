"""Structured Streaming jobs that ingest, clean, aggregate and score clicks as they arrive."""
