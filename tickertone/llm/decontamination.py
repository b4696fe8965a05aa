"""Detect exact and fuzzy matches of benchmark items in documents.

Benchmark items are indexed by their CGK keys, and the index is broadcast so that the documents are
never shuffled. Document windows of each item's size are hashed the same way. When a window shares
a key with an item, the candidate is verified using the exact edit distance between the item and
the text around that window.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, regexp_count, split, xxhash64

from tickertone.llm.batches import expand_counts, flatten_to_bytes, slice_text_batches
from tickertone.llm.cgk import MAX_WINDOW, Walks, max_allowed_edits
from tickertone.llm.tables import (
    materialise_in_small_batches,
    select_hashed_texts,
    exclude_documents,
)
from tickertone.operators.ranking import first_per_key
from tickertone.sources.tables import create_empty_df

_SLICE_BYTES = 2**21

_MATCHES_SCHEMA = (
    "doc_id bigint, text_hash bigint, passage_id bigint, passage_words bigint, edits bigint, "
    "end_word bigint"
)

# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio, as a signed integer.
_HASH_MULTIPLIER = np.int64(0x9E3779B97F4A7C15 - 2**64)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.15,
    recall: float = 0.95,
    min_line_words: int = 10,
    block_bytes: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and benchmark ``item_id`` whose ``text`` the document contains.

    Texts are compared as lowercase alphanumeric words. An item matches if a span of the document
    is within ``edit_rate`` word edits per word of the item. Exact copies are always found, and
    copies with the maximum allowed edits are found with a probability of about ``recall`` or more.
    Item lines with at least ``min_line_words`` words are also matched individually, because a
    question can leak without its answer and cleaning can split an item.

    Returns ``doc_id``, ``text_hash``, ``item_id`` and the best match: the ``whole_item`` flag, the
    passage length (``passage_words``), the exact edit distance (``edits``) and the word offset at
    which it ends in the document (``end_word``). Ties go to the earliest match. Texts without
    words never match. Duplicate rows in either table count once, and null ids are treated like
    any other id.

    The corpus is read once. If the benchmark exceeds ``block_bytes``, that pass filters out the
    documents that cannot match, and the rest are scanned once per benchmark block. This does not
    affect the result.
    """
    spark = docs.sparkSession
    walks = Walks.for_recall(edit_rate, recall, seed)
    passages_df = _extract_passages(benchmark, min_line_words)
    texts_df, broadcast_indexes, prefilter = select_hashed_texts(docs), [], None
    for block in _batch_passages(passages_df, block_bytes):
        index = _Index.of(block, walks)
        broadcast_indexes.append(spark.sparkContext.broadcast(tuple(index)))
        prefilter = index.sieve.merged(prefilter) if prefilter else index.sieve
    if len(broadcast_indexes) > 1:
        texts_df = materialise_in_small_batches(
            _prefilter_texts(texts_df, prefilter, edit_rate)
        )
    match_dfs = [
        _scan_for_matches(texts_df, broadcast_index, walks, edit_rate)
        for broadcast_index in broadcast_indexes
    ]
    matches_df = reduce(
        DataFrame.union, match_dfs, create_empty_df(spark, _MATCHES_SCHEMA)
    )
    best_first = [desc("whole_item"), desc("passage_words"), "edits", "end_word"]
    return first_per_key(
        matches_df.join(passages_df.drop("text"), "passage_id").drop("passage_id"),
        ["doc_id", "text_hash", "item_id"],
        best_first,
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove documents matched by ``find_benchmark_matches``, forwarding ``options`` to it."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, **options))


def substring_edit_distance(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring, and its earliest end offset.

    Uses the bit-parallel algorithm of Myers (1999), which stores one column of the distance matrix
    as bit vectors of its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = match_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


def _extract_passages(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    """Return all items and their long lines.

    Identical texts share a ``passage_id``, so each is searched for only once.
    """
    items_df = benchmark.select("item_id", "text", lit(True).alias("whole_item"))
    line_col = explode(split("text", "\n"))
    lines_df = benchmark.select("item_id", line_col.alias("text"), lit(False))
    is_long = regexp_count("text", lit(r"[\p{L}\p{M}\p{N}]+")) >= min_line_words
    passages_df = items_df.union(lines_df.filter(is_long)).filter(
        col("text").isNotNull()
    )
    return passages_df.withColumn("passage_id", xxhash64("text"))


def _batch_passages(
    passages_df: DataFrame, block_bytes: int
) -> Iterator[dict[int, str]]:
    """Yield id-to-text blocks of at most ``block_bytes``. An oversized text gets its own block."""
    block, total_bytes = {}, 0
    for passage_id, text in (
        passages_df.select("passage_id", "text").distinct().toLocalIterator()
    ):
        text_bytes = len(text.encode())
        if block and total_bytes + text_bytes > block_bytes:
            yield block
            block, total_bytes = {}, 0
        block[passage_id] = text
        total_bytes += text_bytes
    if block:
        yield block


class _TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Each Chinese or Japanese character starts a new word.
    """

    def __init__(self, texts: pa.Array):
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ").cast(
            pa.string()
        )
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(pc.utf8_lower(cleaned), "", " " * 8)
        )
        is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        word_continues = is_word_byte[:-1] & is_word_byte[1:] & (data[1:] - 0xE3 > 6)
        self._data = data
        self._starts = np.flatnonzero(is_word_byte & ~np.append(False, word_continues))
        self._stops = np.flatnonzero(is_word_byte[:-1] & ~word_continues) + 1
        self.firsts = np.searchsorted(self._starts, offsets)

        # Hash only each word's length and first eight bytes. Verification compares full words.
        lengths = self._stops - self._starts
        prefixes = np.ndarray(len(data) - 7, "<i8", data, strides=1)[self._starts]
        prefixes = (prefixes << 8 * np.maximum(8 - lengths, 0)) + lengths
        hashes = (prefixes ^ (prefixes >> 32)) * _HASH_MULTIPLIER
        self.symbols = hashes ^ (hashes >> 29)

    def trigram_cells(self, num_buckets: int) -> np.ndarray:
        """Return the hash bucket of each word trigram. ``num_buckets`` must be a power of two."""
        symbols = self.symbols
        hashes = (
            (symbols[:-2] * _HASH_MULTIPLIER + symbols[1:-1]) * _HASH_MULTIPLIER
            + symbols[2:]
        ) * _HASH_MULTIPLIER
        return (hashes >> 32) & (num_buckets - 1)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def spelled(self, start_word: int, stop_word: int) -> list[bytes]:
        """Return the full bytes of each word in ``[start_word, stop_word)``."""
        starts = self._starts[start_word:stop_word].tolist()
        ends = self._stops[start_word:stop_word].tolist()
        return [
            self._data[start:end].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]


class _Sieve(NamedTuple):
    """A prefilter: all segment sizes and, per trigram, the sizes of segments that may have it."""

    sizes: np.ndarray
    sizes_by_trigram: np.ndarray

    def merged(self, other: "_Sieve") -> "_Sieve":
        """Return the union of two prefilters, using the larger of their hash table sizes."""
        tables = self.sizes_by_trigram, other.sizes_by_trigram
        # A bucket index is the low bits of a hash, so tiling a table preserves every entry.
        left, right = (np.resize(table, max(map(len, tables))) for table in tables)
        return _Sieve(np.union1d(self.sizes, other.sizes), left | right)


class _Index(NamedTuple):
    """An LSH index of one block of passages, split into segments of up to ``MAX_WINDOW`` words."""

    passage_ids: np.ndarray
    spellings: list[bytes]
    segments: np.ndarray  # rows of (passage index, word offset in the passage, size)
    keys: np.ndarray  # sorted
    key_segments: np.ndarray
    sizes_by_trigram: np.ndarray  # hash table of segment size bitmasks

    @classmethod
    def of(cls, block: dict[int, str], walks: Walks) -> "_Index":
        words = _TokenizedTexts(pa.array(block.values(), pa.string()))
        # By the pigeonhole principle, at least one segment of a match is within the edit rate.
        segment_rows = [
            (passage_idx, start, stop - start)
            for passage_idx, size in enumerate(np.diff(words.firsts))
            for start, stop in pairwise(
                np.linspace(0, size, 1 - (-size // MAX_WINDOW), dtype=int)
            )
        ]
        segments = np.array(segment_rows, np.int64).reshape(-1, 3)
        passage_idx, segment_offsets, sizes = segments.T
        starts = words.firsts[passage_idx] + segment_offsets
        keys = walks.keys(words.symbols, starts, starts + sizes, sizes)
        order = keys.argsort(axis=None)

        table = np.zeros(2 ** (len(words.symbols).bit_length() + 3), np.int64)
        segment_idx, trigram_offsets = expand_counts(np.maximum(sizes - 2, 0))
        buckets = words.trigram_cells(len(table))[starts[segment_idx] + trigram_offsets]
        np.bitwise_or.at(table, buckets, 1 << sizes[segment_idx])
        normalised_texts = [
            b" ".join(words.spelled(*span)) for span in pairwise(words.firsts)
        ]
        ids = np.array(list(block))
        return cls(
            ids,
            normalised_texts,
            segments,
            keys.ravel()[order],
            order // keys.shape[1],
            table,
        )

    @property
    def sieve(self) -> _Sieve:
        return _Sieve(np.unique(self.segments[:, 2]), self.sizes_by_trigram)


def _prefilter_texts(
    texts_df: DataFrame, prefilter: _Sieve, edit_rate: float
) -> DataFrame:
    """Keep texts with at least one window that passes the trigram prefilter."""
    broadcast_prefilter = texts_df.sparkSession.sparkContext.broadcast(tuple(prefilter))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = _TokenizedTexts(batch["text"])
            starts, _ = _find_candidate_windows(
                words, _Sieve(*broadcast_prefilter.value), edit_rate
            )
            yield batch.take(np.unique(words.text_of(starts)))

    return texts_df.mapInArrow(filter_batches, texts_df.schema)


def _scan_for_matches(
    texts_df: DataFrame, broadcast_index: Broadcast, walks: Walks, edit_rate: float
) -> DataFrame:
    """Return verified matches between the texts and the passages in one broadcast index."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(*broadcast_index.value)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = _TokenizedTexts(batch["text"])
            candidates = _find_hash_collisions(
                words,
                *_find_candidate_windows(words, index.sieve, edit_rate),
                index,
                walks,
            )
            if matches := list(_verify_candidates(words, candidates, index, edit_rate)):
                row_idx, *match_columns = np.array(matches).T
                columns = [
                    *batch.select(["doc_id", "text_hash"]).take(row_idx).columns,
                    *match_columns,
                ]
                yield pa.record_batch(
                    columns, [field.split()[0] for field in _MATCHES_SCHEMA.split(",")]
                )

    return texts_df.mapInArrow(scan_batches, _MATCHES_SCHEMA)


def _find_candidate_windows(
    words: _TokenizedTexts, prefilter: _Sieve, edit_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and sizes of the windows that pass the trigram count filter.

    An edit changes at most three trigrams, and a match contains all the other trigrams of its
    segment, so the filter has no false negatives.
    """
    size_masks = prefilter.sizes_by_trigram[
        words.trigram_cells(len(prefilter.sizes_by_trigram))
    ]
    hit_positions = np.flatnonzero(size_masks)
    size_masks = size_masks[hit_positions]
    sizes = prefilter.sizes
    starts_by_size = []
    for size in sizes:
        max_edits = max_allowed_edits(size, edit_rate)
        min_hits = size - 2 - 3 * max_edits
        if min_hits < 1:
            starts_by_size.append(np.arange(len(words.symbols)))
            continue
        hits = hit_positions[size_masks & (1 << size) != 0]
        ends = hits[min_hits - 1 :] + 3
        is_dense = ends - hits[: len(ends)] <= size + max_edits
        max_starts = hits[: len(ends)][is_dense]
        ends = ends[is_dense]
        min_starts = np.maximum(
            ends - size - max_edits, words.firsts[words.text_of(ends - 1)]
        )
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        range_idx, offsets = expand_counts(np.maximum(max_starts - min_starts + 1, 0))
        starts_by_size.append(min_starts[range_idx] + offsets)
    counts = np.array([len(starts) for starts in starts_by_size], int)
    return np.concatenate([hit_positions[:0], *starts_by_size]), sizes.repeat(counts)


def _find_hash_collisions(
    words: _TokenizedTexts,
    starts: np.ndarray,
    sizes: np.ndarray,
    index: _Index,
    walks: Walks,
) -> dict[tuple[int, int], set[int]]:
    """Map each (text, passage) pair sharing an LSH key to the passage's estimated start offsets."""
    candidates = defaultdict(set)
    for offset in range(0, len(starts), walks.windows_at_once):
        batch_starts, batch_sizes = (
            values[offset : offset + walks.windows_at_once]
            for values in (starts, sizes)
        )
        text_idx = words.text_of(batch_starts)
        batch_stops = np.minimum(batch_starts + batch_sizes, words.firsts[text_idx + 1])
        keys = walks.keys(words.symbols, batch_starts, batch_stops, batch_sizes)
        low = np.searchsorted(index.keys, keys)
        window_idx, key_idx = np.nonzero(index.keys.take(low, mode="clip") == keys)
        low = low[window_idx, key_idx]
        high = np.searchsorted(index.keys, keys[window_idx, key_idx], "right")
        hit_idx, hit_offsets = expand_counts(high - low)
        pairs = np.unique(
            window_idx[hit_idx] * len(index.segments)
            + index.key_segments[low[hit_idx] + hit_offsets]
        )
        window_idx, segment_idx = np.divmod(pairs, len(index.segments))
        passage_idx, segment_offsets, _ = index.segments[segment_idx].T
        for row in np.stack(
            [
                text_idx[window_idx],
                passage_idx,
                batch_starts[window_idx] - segment_offsets,
            ],
            axis=1,
        ).tolist():
            candidates[row[0], row[1]].add(row[2])
    return candidates


def _verify_candidates(
    words: _TokenizedTexts,
    candidates: dict[tuple[int, int], set[int]],
    index: _Index,
    edit_rate: float,
) -> Iterator[tuple[int, ...]]:
    """Yield (text index, passage id, passage size, edits, end offset) for each verified match."""
    for (text_idx, passage_idx), estimated_starts in candidates.items():
        pattern = index.spellings[passage_idx].split(b" ")
        max_edits = max_allowed_edits(len(pattern), edit_rate)
        text_start, text_stop = words.firsts[text_idx : text_idx + 2].tolist()
        # Walks that start a few words apart can still realign, so search on both sides.
        margin = max_edits + min(len(pattern), MAX_WINDOW)
        estimated_starts = np.array(sorted(estimated_starts))
        split_points = (
            np.flatnonzero(np.diff(estimated_starts) > len(pattern) + 2 * margin) + 1
        )
        alignments = []
        for cluster in np.split(estimated_starts, split_points):
            start = max(cluster[0] - margin, text_start)
            end = min(cluster[-1] + len(pattern) + margin, text_stop)
            edits, end_offset = substring_edit_distance(
                pattern, words.spelled(start, end)
            )
            alignments.append((edits, start - text_start + end_offset))
        if min(alignments)[0] <= max_edits:
            yield text_idx, index.passage_ids[passage_idx], len(pattern), *min(
                alignments
            )
