"""Structured Streaming jobs.

Each job stores its output and checkpoint in one directory. When restarted on that directory, it
resumes from the checkpoint with exactly-once semantics.
"""
