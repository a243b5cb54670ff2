"""Structured Streaming jobs for the live feeds.

Late rows must never be dropped, so watermarks cannot be used to evict state from a state store. The
jobs keep their state in Parquet tables instead and read only the partitions affected by each
micro-batch. Batch processing is idempotent, which makes it safe to restart from the checkpoint.

Each module provides a job class for live streams and a ``stream_*`` function that replays the raw
tables through it.
"""
