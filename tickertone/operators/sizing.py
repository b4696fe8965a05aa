"""Choices that depend on how large an input is. They change the plan, never the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 32 * 2**20

# A quarter of what a scan task reads by default.
_SMALL_SPLIT_BYTES = 32 * 2**20


def is_within_size_limit(rows: DataFrame, max_bytes: int) -> bool:
    """Whether the files behind some rows bound their size. Rows of unknown size never pass."""
    if rows.isStreaming:
        return False
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark a lookup table for broadcast if it is within ``MAX_BROADCAST_BYTES``.

    A larger one is left to a shuffle join, in which adaptive execution splits hot keys.
    """
    return (
        broadcast(lookup)
        if is_within_size_limit(lookup, MAX_BROADCAST_BYTES)
        else lookup
    )


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Deal documents out to all cores if their scan would leave most cores idle.

    Parsing costs many times what a shuffle does. A large input is parsed where it is read.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    is_small = is_within_size_limit(documents, cores * _SMALL_SPLIT_BYTES)
    return documents.repartition(cores) if is_small else documents
