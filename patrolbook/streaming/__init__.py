"""Structured Streaming versions of the ingest jobs: CSV export files and
stop records arriving over time, deduplicated across micro-batches and
restartable from their checkpoints."""
