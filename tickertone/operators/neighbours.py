"""Approximate nearest neighbours by cosine similarity, using random hyperplanes (Charikar, 2002).

Vectors are sorted by their locality-sensitive hash (LSH) codes, which places similar vectors close
together, and are compared only within blocks of that ordering. Multiple independent orderings
improve recall. Blocks are split by row count, so clustered vectors can't skew block sizes.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, posexplode, xxhash64

from tickertone.operators.ranking import top_n_per_key
from tickertone.sources.scratch import Steps

_NUM_HYPERPLANES = 40
_BLOCKS_PER_TASK = 4

# Number of rows of a block's similarity matrix computed at a time.
_ROWS_PER_BATCH = 512


def find_nearest_neighbours(
    vectors: DataFrame, count: int, block_size: int | None = None
) -> DataFrame:
    """Find ``count`` neighbours per vector, as ``id``, ``place``, ``neighbour`` and ``similarity``.

    Vectors must be sparse and non-zero, with a string ``id`` and ``values`` at integer ``dimensions``
    (a few thousand dimensions at most). Similarities are exact; neighbour selection is approximate.

    Larger blocks need more comparisons but fewer orderings, each of which shuffles all vectors.
    The default block size grows with the square root of the vector count to balance the two costs.
    """
    steps = Steps()
    vectors = steps.store(vectors.select("id", "dimensions", "values"))
    vector_count = vectors.count()
    block_size = block_size or count + 1 + 4 * math.isqrt(vector_count)
    block_count = max(math.ceil(vector_count / block_size), 1)
    order_count = _estimate_ordering_count(block_count)
    hashed = steps.store(
        vectors.mapInPandas(
            partial(_with_lsh_codes, order_count=order_count),
            "id string, dimensions array<int>, values array<double>, codes array<bigint>",
        )
    )
    sort_keys = ["order_no", "code", pmod(xxhash64("id"), lit(block_count))]
    candidates = (
        hashed.select(
            "id", "dimensions", "values", posexplode("codes").alias("order_no", "code")
        )
        .repartitionByRange(
            math.ceil(order_count * block_count / _BLOCKS_PER_TASK), *sort_keys
        )
        .sortWithinPartitions(*sort_keys, "id")
        .mapInPandas(
            partial(_search_blocks, count=count, block_size=block_size),
            "id string, neighbour string, similarity double",
        )
    )
    deduplicated = candidates.groupBy("id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    nearest = top_n_per_key(
        deduplicated, ["id"], [desc("similarity"), "neighbour"], count
    )
    return nearest.select("id", "place", "neighbour", "similarity")


def _estimate_ordering_count(block_count: int) -> int:
    """Estimate the number of orderings needed for ``block_count`` blocks.

    Each doubling of the block count separates a vector from about a third of its weakest neighbours.
    """
    return math.ceil(2.5 * 1.5 ** math.log2(block_count))


def _build_normalised_matrix(
    dimensions: Sequence, values: Sequence
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse vectors' active dimensions and a dense, L2-normalised matrix over them."""
    active_dims, columns = np.unique(np.concatenate(dimensions), return_inverse=True)
    rows = np.repeat(np.arange(len(values)), [len(vector) for vector in values])
    matrix = np.zeros((len(values), len(active_dims)))
    matrix[rows, columns] = np.concatenate(values)
    return active_dims, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_lsh_codes(
    batches: Iterator[pd.DataFrame], order_count: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        active_dims, matrix = _build_normalised_matrix(
            list(batch["dimensions"]), list(batch["values"])
        )
        # Seed by dimension so that every task generates the same hyperplanes.
        generators = [
            np.random.default_rng(int(dimension) % 2**32) for dimension in active_dims
        ]
        normals = np.stack(
            [rng.normal(size=(order_count, _NUM_HYPERPLANES)) for rng in generators], 1
        )
        codes = [
            (matrix @ planes > 0) @ (1 << np.arange(_NUM_HYPERPLANES))
            for planes in normals
        ]
        yield batch.assign(codes=list(np.stack(codes, 1)))


def _split_into_blocks(
    batches: Iterator[pd.DataFrame], block_size: int
) -> Iterator[pd.DataFrame]:
    """Split each ordering into blocks, merging a remainder of under half a block into the last."""
    buffer = None
    for batch in batches:
        for order_no, rows in batch.groupby("order_no"):
            if buffer is not None and buffer["order_no"].iat[0] != order_no:
                yield buffer
                buffer = None
            buffer = pd.concat([buffer, rows])
            while len(buffer) >= 1.5 * block_size:
                yield buffer[:block_size]
                buffer = buffer[block_size:]
    if buffer is not None:
        yield buffer


def _search_blocks(
    batches: Iterator[pd.DataFrame], count: int, block_size: int
) -> Iterator[pd.DataFrame]:
    for block in _split_into_blocks(batches, block_size):
        ids = block["id"].to_numpy()
        k = min(count, len(block) - 1)
        _, matrix = _build_normalised_matrix(
            list(block["dimensions"]), list(block["values"])
        )
        for start in range(0, len(block), _ROWS_PER_BATCH):
            similarity = matrix[start : start + _ROWS_PER_BATCH] @ matrix.T
            np.fill_diagonal(similarity[:, start:], -np.inf)
            top_k = np.argpartition(-similarity, k, axis=1)[:, :k]
            yield pd.DataFrame(
                {
                    "id": np.repeat(ids[start : start + _ROWS_PER_BATCH], k),
                    "neighbour": ids[top_k].ravel(),
                    "similarity": np.take_along_axis(similarity, top_k, 1)
                    .ravel()
                    .clip(-1, 1),
                }
            )
