"""Structured Streaming jobs that incrementally update stored datasets as raw data arrives.

``live_bars`` and ``intraday`` drop late rows using a watermark. The other jobs accept arbitrarily
late data, so a watermark could never evict their state. They use the datasets as state instead of a
state store: each micro-batch reads and rewrites only the affected date partitions. Every step is
idempotent, so restarting from a checkpoint neither loses nor duplicates data.

Partitions are daily by default, since a live micro-batch affects only a few days. For backfills,
where each micro-batch spans years, a coarser ``period`` performs better.
"""
