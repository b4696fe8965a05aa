"""Exact Hamming distance self-join using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into partitions and give each a threshold of -1 or more. If the sum of
(threshold + 1) exceeds the maximum distance, any two fingerprints within that distance are within
the threshold on at least one partition. Any such allocation is valid, so each fingerprint uses its
cheapest one: it skips partitions where its value is common and searches a larger radius in others.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, shiftrightunsigned

Partition = Sequence[int]

_ALL_BITS = range(64)

# Cost of one probe in candidates: a probe is a shuffled row, a candidate only a comparison.
_CANDIDATES_PER_PROBE = 30

# Bucket size estimation: index bits of the shared counter table, and the maximum radius looked up.
_COUNTER_BITS, _ESTIMATED_FLIPS = 15, 2

# Maximum number of keys a task holds in memory at once.
_KEY_BATCH_SIZE = 2**18

# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio, as a signed integer.
_HASH_MULTIPLIER = np.int64(0x9E3779B97F4A7C15 - 2**64)


def find_hamming_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return fingerprint pairs ``low`` < ``high`` that differ in at most ``max_distance`` bits.

    ``fingerprints_df`` must be materialised and have a distinct, non-null ``fingerprint`` column.
    A pair may appear once per matching partition. If skew makes every allocation expensive for a
    fingerprint, it probes its full Hamming ball instead, which bounds the cost for any bucket size.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    num_rows, correlation = _bit_correlation(fingerprints_df)
    partitions = partition_bits(
        correlation, choose_partition_count(num_rows, max_distance)
    )
    search_partitions = [*partitions, _ALL_BITS]

    def generate_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in _iter_fingerprints(batches):
            for bits in search_partitions:
                yield pa.record_batch(
                    {"key": _hash_partition_keys(values, bits), "high": values}
                )

    index_df = fingerprints_df.mapInArrow(
        generate_index_entries, "key bigint, high bigint"
    )
    bucket_skew = _estimate_bucket_skew(index_df)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _iter_fingerprints(batches):
            costs = [
                _estimate_costs(values, bits, max_distance, num_rows, bucket_skew)
                for bits in partitions
            ]
            thresholds, cost = allocate_thresholds(np.stack(costs, axis=1))
            is_skewed = cost > _hamming_ball_size(64, max_distance)
            thresholds[is_skewed] = -1
            radii = [*thresholds.T, np.where(is_skewed, max_distance, -1)]
            for bits, radius in zip(search_partitions, radii, strict=True):
                for flips in range(radius.max() + 1):
                    for chunk, keys in _generate_probe_keys(
                        values[radius >= flips], bits, flips
                    ):
                        low = chunk.repeat(keys.shape[1])
                        yield pa.record_batch({"key": keys.ravel(), "low": low})

    distance = bit_count(col("low").bitwiseXOR(col("high")))
    return (
        fingerprints_df.mapInArrow(generate_probes, "key bigint, low bigint")
        .join(index_df.hint("merge"), "key")
        .filter((col("low") < col("high")) & (distance <= max_distance))
        .select("low", "high")
    )


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest valid thresholds for each fingerprint, and their total cost.

    ``costs[f, p, s]`` is the cost for fingerprint ``f`` of threshold ``s - 1`` on partition ``p``.
    The allocations ``s`` must sum to the last index, which is the distance plus one. Dynamic
    programming finds the minimum cost of each budget over each prefix of the partitions.
    """
    num_rows, num_partitions, num_budgets = costs.shape
    min_costs, choices = costs[:, 0], []
    for partition in range(1, num_partitions):
        option_costs = np.full((num_rows, num_budgets, num_budgets), np.inf)
        for allocation in range(num_budgets):
            option_costs[:, allocation:, allocation] = (
                min_costs[:, : num_budgets - allocation]
                + costs[:, partition, [allocation]]
            )
        min_costs = option_costs.min(axis=2)
        choices.append(option_costs.argmin(axis=2))
    remaining = np.full(num_rows, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1, min_costs[:, -1]


def choose_partition_count(num_rows: int, max_distance: int) -> int:
    """Return the cheapest partition count. Larger corpora need fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        uniform_costs = _estimate_uniform_costs(64 // count, max_distance, num_rows)
        return count + allocate_thresholds(np.tile(uniform_costs, (1, count, 1)))[1][0]

    return min(range(1, min(max_distance + 1, 64) + 1), key=estimate_cost)


def partition_bits(correlation: np.ndarray, count: int) -> list[Partition]:
    """Split the bits into equal partitions, greedily adding the most correlated bit to each.

    This confines the skew to a few partitions, which a fingerprint can then skip.
    """
    affinity = np.abs(correlation) * (1 - np.eye(64))
    unassigned, partitions = list(_ALL_BITS), []
    for remaining in range(count, 0, -1):
        bits = []
        for _ in range(len(unassigned) // remaining):
            scores = affinity[np.ix_(unassigned, bits or unassigned)].sum(axis=1)
            bits.append(unassigned.pop(scores.argmax()))
        partitions.append(sorted(bits))
    return partitions


def _bit_correlation(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((65, 65))
        for values in _iter_fingerprints(batches):
            bits = np.column_stack(
                [(values[:, None] >> _ALL_BITS) & 1, np.ones(len(values))]
            )
            gram += bits.T @ bits
        yield pa.record_batch({"cell": np.arange(gram.size), "amount": gram.ravel()})

    cells_df = fingerprints_df.mapInArrow(
        compute_gram_matrix, "cell bigint, amount double"
    )
    gram = _sum_counters(cells_df, 65 * 65).reshape(65, 65)
    num_rows = int(gram[64, 64])
    moments = gram / max(num_rows, 1)
    covariance = moments[:64, :64] - np.outer(moments[64, :64], moments[64, :64])
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return num_rows, covariance / np.outer(stddev, stddev)


def _estimate_bucket_skew(index_df: DataFrame) -> np.ndarray:
    """Estimate each counter's excess index entries relative to a uniform key distribution."""
    cell = shiftrightunsigned("key", 64 - _COUNTER_BITS).alias("cell")
    counters = _sum_counters(
        index_df.select(cell, lit(1).alias("amount")), 2**_COUNTER_BITS
    )
    median = np.median(counters)
    return np.maximum(counters - median - 4 * math.sqrt(median + 1), 0)


def _sum_counters(cells_df: DataFrame, size: int) -> np.ndarray:
    sums = np.zeros(size)
    table = cells_df.groupBy("cell").agg(F.sum("amount")).toArrow()
    sums[table[0].to_numpy()] = table[1].to_numpy()
    return sums


def _estimate_costs(
    values: np.ndarray,
    bits: Partition,
    max_distance: int,
    num_rows: int,
    bucket_skew: np.ndarray,
) -> np.ndarray:
    """Estimate each fingerprint's probe and candidate cost for every threshold, starting at -1."""
    candidates = np.zeros((len(values), max_distance + 2))
    for flips in range(min(max_distance, _ESTIMATED_FLIPS) + 1):
        candidates[:, flips + 1] = np.concatenate(
            [
                bucket_skew[keys >> (64 - _COUNTER_BITS)].sum(axis=1)
                for _, keys in _generate_probe_keys(values, bits, flips)
            ]
        )
    skew_costs = candidates.cumsum(axis=1) / _CANDIDATES_PER_PROBE
    return _estimate_uniform_costs(len(bits), max_distance, num_rows) + skew_costs


def _estimate_uniform_costs(width: int, max_distance: int, num_rows: int) -> np.ndarray:
    probes = np.array(
        [_hamming_ball_size(width, radius) for radius in range(-1, max_distance + 1)],
        float,
    )
    return probes * (1 + num_rows / 2**width / _CANDIDATES_PER_PROBE)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flips) for flips in range(radius + 1))


def _generate_probe_keys(
    values: np.ndarray, bits: Partition, flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint chunks with their keys for every combination of ``flips`` flipped bits."""
    masks = np.array(
        [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, flips)],
        np.int64,
    )
    chunk_size = 1 + _KEY_BATCH_SIZE // (1 + len(masks))
    for start in range(0, len(values), chunk_size):
        chunk = values[start : start + chunk_size]
        yield chunk, _hash_partition_keys(chunk[:, None] ^ masks, bits)


def _hash_partition_keys(values: np.ndarray, bits: Partition) -> np.ndarray:
    """Hash the partition mask with each masked fingerprint. Collisions only add candidates."""
    mask = _bit_mask(bits)
    mixed = ((values & mask) * _HASH_MULTIPLIER) ^ mask
    return (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER


def _bit_mask(bits: Partition) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)


def _iter_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch["fingerprint"].to_numpy() for batch in batches if batch.num_rows)
