"""Structured Streaming jobs that incrementally update stored tables as feed files arrive.

Corrections can arrive years after a game, so there are no watermarks and late data is never
dropped. Each micro-batch recomputes only the affected games, and its writes are idempotent: after
a restart, Spark replays the uncommitted batch and the tables reach the same state.
"""
