"""Structured Streaming jobs that incrementally update tables as files arrive.

Late data is never dropped, so there are no watermarks. Deduplication and join state is kept in
Spark's RocksDB state store. Each micro-batch appends only its own changes to a merge-on-read table,
so its cost does not grow with table size. Every table records its last committed batch, which
makes replaying a batch after a restart idempotent.
"""
