"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive days late, and a single late row can invalidate an earlier result. A watermark
would drop such rows, so none is used. Instead, each job stores its state in Parquet tables and
recomputes the rows affected by each micro-batch. The result matches a batch run regardless of
micro-batch boundaries.
"""
