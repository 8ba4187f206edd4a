"""Structured Streaming versions of the incremental jobs.

Every stream records its progress in a checkpoint folder and writes each
micro-batch with ``foreachBatch`` into a folder named by the batch id,
overwriting it, so a batch replayed after a restart rewrites the same files
instead of adding them twice. Results never depend on arrival order: upserts
resolve by ``recorded_at`` and derived rows by generation.
"""
