"""Structured Streaming forms: landing-folder ingest, exactly-once topic ingest, keyed state, upserts.

Every job here checkpoints its progress (and state) in a caller-given
folder, and every sink either is Spark's exactly-once file sink or writes
each micro-batch idempotently (a replayed batch overwrites its own output),
so a stop and restart anywhere leaves no gap and no duplicate.
"""
