"""Streaming jobs that ingest files as they arrive in a directory.

Corrections can arrive years late, so no watermark could safely close a window and none is used.
State is kept in Spark's state store or in the stored tables. Micro-batch merges are idempotent and
order-independent, so replaying a batch is safe.
"""
