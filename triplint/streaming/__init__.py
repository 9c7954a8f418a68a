"""Structured Streaming jobs that audit trips as they arrive."""
