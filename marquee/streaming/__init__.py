"""Structured Streaming jobs: incremental catalogue deliveries and running per-year statistics."""
