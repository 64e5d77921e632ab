"""Explicit-schema readers for source tables and topic logs, batch and stream."""
