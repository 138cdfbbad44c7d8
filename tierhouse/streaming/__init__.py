"""Structured Streaming jobs with exactly-once writes to versioned tables."""

from tierhouse.streaming.job import StreamJob

__all__ = ["StreamJob"]
