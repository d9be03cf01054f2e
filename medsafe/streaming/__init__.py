"""Structured Streaming versions of the incremental jobs.

Each reads arriving Parquet files of a table, keeps its state in Spark's
checkpointed state store (or in batch-tagged tables for foreachBatch sinks) and
writes an updatable result table, so a restart resumes from the checkpoint
without losing or double-counting rows.
"""
