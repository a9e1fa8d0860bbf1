"""Structured Streaming jobs: continuous raw ingestion, deduplicated events, near-real-time
balances and per-day quality metrics. Every job keeps its progress in a checkpoint folder
and can be stopped and restarted without losing or repeating a source row."""
