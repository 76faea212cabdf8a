"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks because late data must never be dropped. Where that would cause unbounded
growth in Spark's state store, the stored table holds the state instead.
"""
