"""Structured Streaming jobs over access logs as they arrive."""
