"""Incremental versions of the jobs over Structured Streaming, with exactly-once written results."""
