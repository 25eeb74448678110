"""Structured Streaming jobs that incrementally update landing folders and warehouse tables.

Data may arrive weeks late and must still be processed, so no watermark could ever close a window,
and a state store would grow without bound. These jobs keep their state in tables partitioned by
day instead. Each micro-batch reads and rewrites only the affected partitions and is idempotent,
which gives exactly-once results across restarts.
"""
