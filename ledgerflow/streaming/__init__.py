"""Structured Streaming: feed sources, idempotent sinks and named operations."""
