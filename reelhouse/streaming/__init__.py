"""Structured Streaming jobs: consume-once file ingestion and continuously updated counts.

Every job keeps its progress in a checkpoint folder and writes through ``foreachBatch``
with writes keyed by the micro-batch id, so a restart after a stop or a crash neither
loses nor repeats a batch.
"""
