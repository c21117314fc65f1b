"""Structured Streaming jobs: land pages and stage feed rows as they arrive."""
