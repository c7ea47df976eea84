"""Structured Streaming jobs that incrementally update tables as data arrives.

Backfills can be arbitrarily old, so no job sets a watermark and late data is never dropped.
Idempotent micro-batch writes, combined with checkpointing, provide exactly-once semantics.
"""
