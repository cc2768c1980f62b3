"""Structured Streaming jobs for incoming trips.

Each job takes a streaming DataFrame and a `StreamTarget` and returns the started query. When
restarted with the same target, it resumes from its checkpoint with exactly-once guarantees.
"""
