"""Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must still be processed, which rules out watermarks. Without a
watermark, Spark's state store would have to retain all history, so state is kept in partitioned
tables instead. Each micro-batch rewrites only the affected partitions, and writes are idempotent
so that Spark can safely retry a failed batch.

Every ``follow_*`` function returns a writer that only needs a checkpoint location and a trigger.
"""
