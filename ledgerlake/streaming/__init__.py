"""Structured Streaming jobs over transaction files as they arrive."""
