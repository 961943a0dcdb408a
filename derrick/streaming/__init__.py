"""Structured Streaming maintenance of the marts.

Each job reads its tables as file streams, keeps running aggregates (or the
failure log) in Spark's checkpointed state, and upserts the changed keys into
its sink in ``foreachBatch``. Batches are idempotent: a replayed batch writes
the same rows again, so a restart from the checkpoint neither loses nor
repeats anything. No watermark is set, because no row may be dropped for
arriving late; state grows with the number of keys (days, or well-days).
"""
