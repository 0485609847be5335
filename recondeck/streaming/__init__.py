"""Structured Streaming jobs: the change feed's hourly counts and its upsert
into the copy, and the write-back of created ticket keys as responses arrive.

Each job reads files as a stream with a declared schema, records progress in
a checkpoint folder, and applies every micro-batch with ``foreachBatch`` in
an idempotent way (a batch written twice leaves the same result), so a
restart neither loses nor double-applies a batch.
"""
