"""Structured Streaming jobs that incrementally update tables as files arrive.

Arbitrarily late data must be processed, which rules out event-time watermarks, and without one Spark
could never evict anything from its state store. Each job therefore reduces its micro-batch and merges
it into stored tables. Spark replays an interrupted batch on restart, so every merge is idempotent.
"""
