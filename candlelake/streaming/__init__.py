"""Structured Streaming jobs that incrementally update tables as new files arrive.

Corrections can arrive years late, so these jobs never finalize windows or drop late data. Each micro-batch is
idempotent and rewrites only the affected partitions, so restarting from a checkpoint neither loses nor duplicates
data.
"""
