"""Best-fit packing of documents into training sequences, planned from a chunk length histogram.

Chunks of equal length are interchangeable, so best-fit decreasing can run on their counts
(Krell et al., 2021; Ding et al., 2024). The plan's size depends only on the sequence length. Each
chunk is then assigned to its planned slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from tickertone.llm.batches import to_binary_array, expand_counts
from tickertone.llm.ranks import BinAssignment, count_by_group, assign_bins, with_row_id
from tickertone.llm.tables import materialise_in_small_batches, select_hashed_texts
from tickertone.llm.tokens import Encoder, broadcast_tokenizer


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eod_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eod_token_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` as little-endian uint32 values. Only a document's first chunk can be
    shorter than ``capacity``. Null or empty text yields one chunk with just the end-of-document
    token. Duplicate rows and rows with a null id are tokenized like any other.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, token_counts in Encoder(tokenizer_broadcast.value).documents(
            batches, eod_token_id
        ):
            row_idx, chunk_idx = expand_counts(-(-token_counts // capacity))
            stop = (token_counts[row_idx] - 1) % capacity + 1 + chunk_idx * capacity
            length = np.minimum(stop, capacity)
            byte_offsets = 4 * np.append(0, length.cumsum())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), byte_offsets
                    ).cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return (
        select_hashed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(chunk_batches, schema)
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, leaving no gaps between chunks.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Extra columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Every row gets its own slot, including duplicates. Length ties
    are broken by a hash of the id, so with unique ids the result is independent of input partitioning.
    """
    keyed_by_length = chunks.select(
        col("length").alias("group"),
        struct("doc_id", "piece").alias("identity"),
        struct("*").alias("payload"),
    )
    rows = materialise_in_small_batches(with_row_id(keyed_by_length))
    assigned = assign_bins(rows, plan_best_fit(count_by_group(rows, "group"), capacity))
    offset = col("load") + col("turn") * col("payload.length")
    packed = (
        col("payload").withField("sequence_id", col("bin")).withField("offset", offset)
    )
    return assigned.select(packed.alias("packed")).select("packed.*")


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[BinAssignment]:
    """Run best-fit decreasing on a histogram: longest chunk first, into the fullest sequence it fits.

    Sequences with identical layouts form a range and are filled together. The plan size is bounded:
    each length adds at most two ranges, and a range holds at most sqrt(2 * capacity) distinct lengths.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Each range is (free space, first sequence id, sequence count). The last holds the empty sequences.
    ranges = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_remaining := histogram[length] - n_assigned:
            free_space, first_seq, n_available = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_seq = min(free_space // length, n_remaining)
            n_used = min(n_available, n_remaining // per_seq)
            plan.append(
                BinAssignment(
                    length,
                    n_assigned,
                    n_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_seq
            insort(ranges, (free_space - per_seq * length, first_seq, n_used))
            if n_used < n_available:
                insort(ranges, (free_space, first_seq + n_used, n_available - n_used))
    return plan


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one training row per ``sequence_id``.

    ``ids`` holds the sequence's tokens. ``doc_ids`` and ``lengths`` describe its chunks in order, so
    a trainer can mask attention across document boundaries.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
