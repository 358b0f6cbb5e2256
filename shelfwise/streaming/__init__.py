"""Structured Streaming jobs that incrementally update stored tables.

Each module provides functions that take arbitrary streaming DataFrames and return configured stream writers, plus a
job that runs them on the input table files. Results do not depend on arrival order, micro-batch boundaries
or restarts: every write is keyed by batch ID, so replaying a batch is idempotent.
No watermark is used, because late purchases must always be counted.
"""
