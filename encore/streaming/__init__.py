"""Structured Streaming versions of the near-real-time jobs."""
