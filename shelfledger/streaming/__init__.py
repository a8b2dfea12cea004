"""Streaming jobs that incrementally update a store's tables as files arrive.

Rows can be arbitrarily late and must still be processed, so a watermark could never evict state. State
is therefore kept in the store's tables, mostly partitioned by day, instead of on executors. A micro-batch
reads and rewrites only the affected days, and commits its state and results atomically.
"""
