"""Structured Streaming jobs that write to a store with exactly-once semantics."""
