"""Structured Streaming jobs over sheet rows arriving in sync order.

Rows land as Parquet files in a landing folder; each job reads them with
``readStream``, keeps its state in Spark's checkpointed state store or in
stored tables, and writes every micro-batch idempotently, keyed by the
batch id, so a restart after a stop neither loses nor repeats a row.
"""
