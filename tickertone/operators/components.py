"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Between iterations, each task also contracts the edges in its partition. This never adds an edge,
and resolves most components immediately when neighbouring nodes have close ids.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    least,
    lit,
    shiftright,
    when,
)

from tickertone.operators.joins import null_safe_join
from tickertone.sources.scratch import Steps

# Number of Arrow batches contracted at a time, which bounds a task's memory use.
_BATCHES_PER_CONTRACTION = 200


def connected_components(edges: DataFrame, steps: Steps | None = None) -> DataFrame:
    """Map each ``node`` to its component's lowest id (``root``), given two columns of bigint ids.

    Roots get no row of their own. Iterative callers can pass ``steps`` to store intermediate results.
    """
    steps = steps or Steps()
    contracted = steps.store(_contract_edges(edges.toDF("node", "root")))
    while not _is_star_forest(contracted):
        contracted = steps.store(
            _contract_edges(_small_star_step(_large_star_step(contracted)))
        )
    return contracted


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    return (
        edges.select("node", lit(True).alias("is_leaf"))
        .union(edges.select("root", lit(False)))
        .groupBy("node")
        .agg((bool_or("is_leaf") & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    new_root = coalesce("lowest", "root").alias("root")
    return null_safe_join(edges, min_neighbours, ["root"]).select("node", new_root)


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    leaf = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        null_safe_join(edges, min_neighbours, ["node"])
        .select(leaf, "lowest")
        .toDF("node", "root")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    bucketed = edges.withColumn("id_range", shiftright(least("node", "root"), 16))
    rebalanced = bucketed.hint("rebalance", "id_range").drop("id_range")
    return rebalanced.mapInPandas(_contract_partition, "node bigint, root bigint")


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        ids, edges = np.unique(pd.concat(chunk).to_numpy(), return_inverse=True)
        edges = edges.reshape(-1, 2)
        parent = np.arange(len(ids))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            edges = parent[edges]
        is_leaf = ids != ids[parent]
        yield pd.DataFrame({"node": ids[is_leaf], "root": ids[parent][is_leaf]})
