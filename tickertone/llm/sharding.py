"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key goes to the first node clockwise of its hash
whose shard isn't full. All keys in an arc visit the same nodes in the same order, so overflow is
planned from one count per arc, and rows are assigned by their rank within the arc.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickertone.llm.ranks import BinAssignment, count_by_group, assign_bins, with_row_id
from tickertone.llm.tables import create_constant_table
from tickertone.sources.scratch import materialise

_RING_BITS = 62

# The ring and the plan are broadcast, and have about one row per node.
_MAX_NODES = 2**20


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring. It owns the arc ending at that position."""

    position: int
    replica: int
    shard: int


def build_ring(num_shards: int, replicas: int) -> list[VirtualNode]:
    """Return the nodes in clockwise order. A node's position doesn't depend on the other shards."""
    if num_shards < 1 or not 1 <= replicas <= _MAX_NODES // num_shards:
        raise ValueError(f"a ring takes from 1 to {_MAX_NODES} nodes")
    return sorted(
        VirtualNode(
            xxh64_intdigest(f"{shard}/{replica}".encode()) >> (64 - _RING_BITS),
            replica,
            shard,
        )
        for shard in range(num_shards)
        for replica in range(replicas)
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    replicas: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and contiguous ``slot`` index, replacing columns with those names.

    Without ``slack``, shard row counts differ by at most one. Otherwise a shard may exceed the
    mean by that fraction, and fewer rows overflow or move when the corpus or the ring changes.

    Null keys are hashed like any other. Rows with equal keys stay together until their shard is
    full, so even a heavily skewed key can't break the bound. Duplicate rows each get their own
    slot. Rows with duplicate or null ids may swap positions if the input partitioning changes.
    """
    ring = build_ring(num_shards, replicas)
    hashed_df = docs.select(
        shiftrightunsigned(xxhash64(key), 64 - _RING_BITS).alias("position"),
        col("doc_id").alias("identity"),
        struct("*").alias("payload"),
    )
    with_arc_df = _assign_arcs(hashed_df, ring).select("group", "identity", "payload")
    materialised_df = materialise(with_row_id(with_arc_df))
    counts = count_by_group(materialised_df, "group")
    plan = plan_overflow(
        ring, counts, compute_shard_capacities(sum(counts.values()), num_shards, slack)
    )
    sharded_row = (
        col("payload")
        .withField("shard", col("bin").cast("int"))
        .withField("slot", col("load") + col("turn"))
    )
    return (
        assign_bins(materialised_df, plan)
        .select(sharded_row.alias("sharded"))
        .select("sharded.*")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by shard, with consecutive slots in each file."""
    file_index = call_function("div", col("slot"), lit(rows_per_file))
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack < 0:
        raise ValueError("slack can't be negative")
    if slack:
        return [math.ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def plan_overflow(
    ring: list[VirtualNode], counts: Mapping[int, int], capacities: list[int]
) -> list[BinAssignment]:
    """Assign each arc's rows to the next shards clockwise that have spare capacity.

    Arcs are processed in replica order, so all shards fill at the same rate and only the last arcs
    overflow. Each assignment exhausts an arc or fills a shard.
    """
    loads = [0] * len(capacities)
    plan = []
    for arc in sorted(counts, key=lambda arc: (ring[arc].replica, ring[arc].shard)):
        num_assigned, node = 0, arc
        while num_assigned < counts[arc]:
            shard = ring[node].shard
            if num_rows := min(
                counts[arc] - num_assigned, capacities[shard] - loads[shard]
            ):
                plan.append(
                    BinAssignment(
                        arc, num_assigned, num_rows, shard, num_rows, loads[shard]
                    )
                )
                num_assigned += num_rows
                loads[shard] += num_rows
            node = (node + 1) % len(ring)
    return plan


def _assign_arcs(hashed_df: DataFrame, ring: list[VirtualNode]) -> DataFrame:
    """Add the arc containing each ``position`` as ``group``, using a binned range join."""
    ends = [node.position for node in ring] + [2**_RING_BITS - 1]
    bounds = zip([-1, *ends], ends, strict=False)
    rows = [
        (arc % len(ring), lower, upper) for arc, (lower, upper) in enumerate(bounds)
    ]
    arcs_df = create_constant_table(
        hashed_df.sparkSession, rows, "`group` int, after bigint, last bigint"
    )
    shift = _RING_BITS - len(ring).bit_length()
    cells = sequence(shiftright("after", shift), shiftright("last", shift))
    return (
        hashed_df.withColumn("cell", shiftright("position", shift))
        .join(broadcast(arcs_df.withColumn("cell", explode(cells))), "cell")
        .filter((col("position") > col("after")) & (col("position") <= col("last")))
    )
