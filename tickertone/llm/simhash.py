"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so any number of documents with the same
fingerprint costs only one row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from tickertone.llm.batches import expand_counts, flatten_to_bytes, slice_text_batches
from tickertone.llm.pigeonhole import find_hamming_pairs
from tickertone.llm.tables import (
    materialise_lookup,
    document_join_condition,
    materialise_in_small_batches,
    select_hashed_texts,
)
from tickertone.operators.components import connected_components
from tickertone.operators.joins import null_safe_join
from tickertone.sources.scratch import materialise

_SEED = 42
_SLICE_BYTES = 2**19

# Sentinel that makes null ids sort last.
_MAX_DOC_ID = 2**63 - 1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit ``fingerprint``.

    Words are delimited by ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the
    XXH64 of more than half the shingles, so a tie gives 0. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            fingerprints = _majority_vote_bits(
                *_hash_shingles(batch["text"], shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    return select_hashed_texts(docs).mapInArrow(fingerprint_batches, schema)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``compute_fingerprints`` rows with their component's lowest id as ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits; the search is exact.
    All texts with no words form one group. All rows are returned, including duplicates. Rows with
    null ids are grouped like any other, and a group with only null ids has a null ``component_id``.
    """
    return _group_fingerprints(docs, shingle_words, max_distance).drop("group")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per ``find_near_duplicate_groups`` group."""
    members_df = materialise(
        _group_fingerprints(docs, shingle_words, max_distance)
        .groupBy("group", "doc_id", "text_hash")
        .count()
    )
    sort_key = struct(coalesce("doc_id", lit(_MAX_DOC_ID)).alias("id"), "text_hash")
    canonical_df = members_df.groupBy("group").agg(F.min(sort_key).alias("first"))
    affected_df = materialise_lookup(
        null_safe_join(members_df, canonical_df, ["group"])
        .withColumn("stays", sort_key == col("first"))
        .filter(~col("stays") | (col("count") > 1))
        .select("doc_id", "text_hash", "stays")
    )
    # Text is only shuffled for canonical rows that appear more than once in the input.
    duplicates_df = docs.join(
        affected_df.filter("stays"),
        document_join_condition(docs, affected_df),
        "left_semi",
    )
    deduplicated_df = duplicates_df.groupBy(
        "doc_id", xxhash64(coalesce("text", lit("")))
    ).agg(first(struct("*")).alias("survivor"))
    unaffected_df = docs.join(
        affected_df, document_join_condition(docs, affected_df), "left_anti"
    )
    return unaffected_df.union(deduplicated_df.select("survivor.*"))


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each fingerprint with its component's lowest fingerprint (``group``) and lowest id."""
    fingerprints_df = materialise_in_small_batches(
        compute_fingerprints(docs, shingle_words)
    )
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(find_hamming_pairs(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    groups_df = distinct_df.join(roots_df, "fingerprint", "left").select(
        "fingerprint", "first_id", coalesce("root", "fingerprint").alias("group")
    )
    component_ids_df = groups_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_df = null_safe_join(
        groups_df.drop("first_id"), component_ids_df, ["group"]
    )
    return null_safe_join(fingerprints_df, labelled_df, ["fingerprint"])


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    texts = pc.ascii_lower(texts).cast(pa.string())
    data, offsets = flatten_to_bytes(pc.binary_join_element_wise(texts, "", " "))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_word_end = is_space & ~np.append(True, is_space[:-1])
    first_word = np.searchsorted(np.flatnonzero(is_word_end), offsets)
    # Normalise to exactly one space after each word, so every shingle is a contiguous byte range.
    normalised = np.where(is_space, np.uint8(0x20), data)[is_word_end | ~is_space]
    word_start = np.append(0, np.flatnonzero(normalised == 0x20) + 1)

    word_counts = np.diff(first_word)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row, pos = expand_counts(shingle_counts)
    shingle_start = first_word[row] + pos
    stops = (
        word_start[np.minimum(shingle_start + shingle_words, first_word[row + 1])] - 1
    )
    content = normalised.tobytes()
    # Use memoryviews: lists of Python ints would take twenty times the size of a very long text.
    spans = zip(memoryview(word_start[shingle_start]), memoryview(stops), strict=True)
    hashes = (xxh64_intdigest(content[start:stop], _SEED) for start, stop in spans)
    return np.fromiter(hashes, np.uint64, len(stops)).view(np.int64), shingle_counts


def _majority_vote_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each segment of ``counts`` hashes, return the bits set in more than half of them."""
    result = np.zeros(len(counts), np.int64)
    non_empty = np.flatnonzero(counts)
    starts = (counts.cumsum() - counts)[non_empty]
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        result[non_empty] |= (2 * votes > counts[non_empty]).astype(np.int64) << bit
    return result
