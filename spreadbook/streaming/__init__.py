"""Incremental and Structured Streaming jobs over the attempt stream."""
