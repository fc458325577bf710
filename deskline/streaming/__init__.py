"""Structured Streaming versions of the cleaning, scoring and triage jobs."""
