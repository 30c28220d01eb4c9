"""Restartable Structured Streaming versions of the jobs, reading from an inbox directory."""
