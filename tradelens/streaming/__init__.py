"""Structured Streaming versions of the jobs, with checkpoints and
exactly-once or idempotent sinks."""
