"""Assign rows to bins by rank, using a plan built only from group counts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from tickertone.llm.tables import materialise_lookup, create_constant_table

_ROWS_PER_SLICE = 1_000_000


class BinAssignment(NamedTuple):
    """A range of ranks in one group, assigned to consecutive bins with ``per_bin`` rows each."""

    group: int
    first_rank: int
    rows: int
    first_bin: int
    per_bin: int
    load: int  # load of each target bin before this assignment


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique row id, ``serial``, that is stable across task retries once materialised."""
    return rows.withColumn("serial", monotonically_increasing_id())


def count_by_group(rows: DataFrame, group: str) -> dict[int, int]:
    """Collect the row count per group. The caller's parameters must bound the number of groups."""
    return dict(rows.groupBy(group).count().collect())


def assign_bins(rows: DataFrame, plan: Sequence[BinAssignment]) -> DataFrame:
    """Join rows to the plan's assignments by their rank within their ``group``.

    ``rows`` needs that column, an ``identity`` that determines the order, and a ``payload``. It
    must be materialised after ``with_row_id``. Returns the payload with its ``bin``, the bin's
    ``load`` before the assignment, and ``turn``, its index among the assignment's rows in that bin.
    """
    schema = ", ".join(f"`{field}` bigint" for field in BinAssignment._fields)
    plan_df = create_constant_table(rows.sparkSession, plan, schema)
    max_group_size = max(
        (assignment.first_rank + assignment.rows for assignment in plan), default=0
    )
    offset = col("rank") - col("first_rank")
    return (
        _rank_within_groups(rows, max_group_size)
        .join(broadcast(plan_df), "group")
        .filter((offset >= 0) & (offset < col("rows")))
        .select(
            "payload",
            (col("first_bin") + call_function("div", offset, col("per_bin"))).alias(
                "bin"
            ),
            "load",
            (offset % col("per_bin")).alias("turn"),
        )
    )


def _rank_within_groups(rows: DataFrame, max_group_size: int) -> DataFrame:
    """Rank each group's rows from 0, ordered by a hash of their identity.

    To avoid ranking a whole group in one task, rows are bucketed by the hash's leading bits. Each
    bucket is ranked separately and offset by the row count of the preceding buckets. The ranks
    don't depend on the number of buckets.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    bucket_bits = max(max_group_size // _ROWS_PER_SLICE, 8 * parallelism).bit_length()
    hashed_df = rows.withColumn("draw", xxhash64(lit("rank"), "identity"))
    bucketed_df = _salt_skewed_buckets(
        hashed_df.withColumn("slice", shiftright("draw", 64 - bucket_bits)),
        max_group_size,
    )
    keys = ["group", "slice", "part"]
    running_total = F.sum("count").over(
        Window.partitionBy("group").orderBy("slice", "part")
    )
    offsets_df = (
        bucketed_df.groupBy(keys)
        .count()
        .select(*keys, (running_total - col("count")).alias("start"))
    )
    local_rank = row_number().over(
        Window.partitionBy(keys).orderBy("draw", "identity", "serial")
    )
    # Broadcasting the rows instead would keep the offsets' partitioning: one task per group.
    return bucketed_df.join(offsets_df.hint("shuffle_hash"), keys).select(
        "group", "payload", (col("start") + local_rank - 1).alias("rank")
    )


def _salt_skewed_buckets(bucketed_df: DataFrame, max_group_size: int) -> DataFrame:
    """Add a ``part`` column: a salt for buckets skewed by a frequent identity, otherwise 0."""
    if max_group_size < 2 * _ROWS_PER_SLICE:
        return bucketed_df.withColumn("part", lit(0))
    num_salts = floor(count("*") / _ROWS_PER_SLICE).alias("parts")
    skewed_df = materialise_lookup(
        bucketed_df.groupBy("group", "slice").agg(num_salts).filter(col("parts") > 1)
    )
    salt = pmod(xxhash64("serial"), coalesce("parts", lit(1)))
    return (
        bucketed_df.join(skewed_df, ["group", "slice"], "left")
        .withColumn("part", salt)
        .drop("parts")
    )
