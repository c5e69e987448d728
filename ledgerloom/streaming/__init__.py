"""Structured Streaming jobs that process incoming payments exactly once, including across restarts."""
