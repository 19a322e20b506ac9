"""Structured Streaming jobs. Late data is never dropped, and restarts do not affect results."""
