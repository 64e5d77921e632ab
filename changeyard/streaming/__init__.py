"""Structured Streaming jobs: foreachBatch functions and starters."""
