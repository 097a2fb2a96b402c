"""Structured Streaming jobs: validated ingest with cross-batch deduplication and late-data
aggregates, restartable from their checkpoints."""

__all__ = [
]
