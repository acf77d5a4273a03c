"""Structured Streaming versions of the scoring, profiling and joining jobs."""
