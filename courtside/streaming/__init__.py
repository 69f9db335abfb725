"""Streaming queries that keep tables up to date.

Scorers correct games weeks after they end, so no stream has a watermark: late data is never dropped
and records are deduplicated however late they arrive. The required state is kept in RocksDB or in a
table, not on the heap. Every batch is idempotent, so a stream resumes from ``<target>/checkpoint``
without losing or duplicating rows.
"""
