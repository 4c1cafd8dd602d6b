"""Structured Streaming versions of the jobs, with exactly-once keyed sinks."""
